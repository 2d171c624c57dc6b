SELECT customer_id, customer_name, segment, industry, account_owner, created_date, sensitivity_tier, lifetime_sales,
       order_count, support_ticket_count, average_satisfaction_score, critical_ticket_count, c.region_id,
       min(r.sales_region) AS region_label, count(r.region_id) AS region_matches
FROM {gold_customer_360} c
LEFT JOIN {entity_region} r ON r.region_id = c.region_id
GROUP BY ALL
