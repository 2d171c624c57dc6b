SELECT customer_name, segment, industry, country, {money_total amount=lifetime_sales} AS lifetime_sales,
       sum(support_ticket_count)::BIGINT AS support_tickets, avg(average_satisfaction_score) AS average_satisfaction
FROM {gold_customer_360}
GROUP BY ALL
