SELECT 'bronze_products' AS table_name, * FROM {constraints_of_table landed=bronze_products key=product_id}
UNION ALL
SELECT 'bronze_customers', * FROM {constraints_of_table landed=bronze_customers key=customer_id}
UNION ALL
SELECT 'bronze_orders', * FROM {constraints_of_table landed=bronze_orders key=order_id}
UNION ALL
SELECT 'bronze_tickets', * FROM {constraints_of_table landed=bronze_tickets key=ticket_id}
