SELECT 'bronze_regions' AS table_name, * FROM {duplicate_keys_of_table landed=bronze_regions key=region_id}
UNION ALL
SELECT 'bronze_products', * FROM {duplicate_keys_of_table landed=bronze_products key=product_id}
UNION ALL
SELECT 'bronze_customers', * FROM {duplicate_keys_of_table landed=bronze_customers key=customer_id}
UNION ALL
SELECT 'bronze_orders', * FROM {duplicate_keys_of_table landed=bronze_orders key=order_id}
UNION ALL
SELECT 'bronze_tickets', * FROM {duplicate_keys_of_table landed=bronze_tickets key=ticket_id}
