SELECT user_principal_name, {money_total amount=lifetime_sales} AS lifetime_sales,
       sum(support_ticket_count)::BIGINT AS support_tickets, avg(average_satisfaction_score) AS average_satisfaction,
       sum(critical_ticket_count)::BIGINT AS critical_tickets, count(DISTINCT customer_id) AS customer_count
FROM (SELECT DISTINCT * FROM account_owner_map WHERE user_principal_name IS NOT NULL) m
LEFT JOIN {gold_customer_360} c USING (account_owner)
GROUP BY ALL
