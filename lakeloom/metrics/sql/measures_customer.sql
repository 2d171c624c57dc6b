SELECT CASE WHEN grouping(sales_region) = 0 THEN 'sales_region'
            WHEN grouping(country) = 0 THEN 'country'
            WHEN grouping(segment) = 0 THEN 'segment'
            WHEN grouping(industry) = 0 THEN 'industry'
            ELSE 'all' END AS dimension,
       coalesce(sales_region, country, segment, industry) AS dimension_value,
       {money_total amount=lifetime_sales} AS lifetime_sales,
       sum(support_ticket_count)::BIGINT AS support_tickets, avg(average_satisfaction_score) AS average_satisfaction,
       sum(critical_ticket_count)::BIGINT AS critical_tickets, count(DISTINCT customer_id) AS customer_count
FROM {gold_customer_360}
GROUP BY GROUPING SETS ((), sales_region, country, segment, industry)
