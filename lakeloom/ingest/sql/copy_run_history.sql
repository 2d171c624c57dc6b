SELECT 'orders' AS table_name, *
FROM {run_history_of_table increments=order_increments snapshot=bronze_orders key=order_id}
UNION ALL
SELECT 'support_tickets', *
FROM {run_history_of_table increments=ticket_increments snapshot=bronze_tickets key=ticket_id}
