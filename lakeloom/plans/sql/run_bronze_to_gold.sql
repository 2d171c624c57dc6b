SELECT 'bronze.customers' AS table_name, count(*) AS row_count FROM bronze_customers
UNION ALL SELECT 'bronze.orders', count(*) FROM bronze_orders
UNION ALL SELECT 'silver.customer_orders', count(*) FROM {silver_customer_orders}
UNION ALL SELECT * FROM {silver_to_gold}
