SELECT c.*, coalesce(o.order_count, 0) AS order_count, coalesce(o.lifetime_sales, 0) AS lifetime_sales,
       o.last_order_date, coalesce(t.support_ticket_count, 0) AS support_ticket_count,
       t.average_satisfaction_score, coalesce(t.critical_ticket_count, 0) AS critical_ticket_count
FROM {silver_customers} c
LEFT JOIN {order_summary} o ON o.customer_id = c.customer_id
LEFT JOIN {ticket_summary} t ON t.customer_id = c.customer_id
