SELECT {money_total amount=lifetime_sales} AS lifetime_sales,
       sum(support_ticket_count)::BIGINT AS support_tickets, avg(average_satisfaction_score) AS average_satisfaction,
       sum(critical_ticket_count)::BIGINT AS critical_tickets, count(DISTINCT customer_id) AS customer_count
FROM {gold_customer_360}
