SELECT count(*) AS total_customers, {money_total amount=lifetime_sales} AS total_sales,
       sum(order_count)::BIGINT AS total_orders, sum(support_ticket_count)::BIGINT AS total_support_tickets,
       avg(average_satisfaction_score) AS average_satisfaction_score
FROM {gold_customer_360}
