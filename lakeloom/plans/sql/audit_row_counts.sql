SELECT 'bronze.regions' AS table_name, count(*) AS row_count FROM bronze_regions
UNION ALL SELECT 'bronze.products', count(*) FROM bronze_products
UNION ALL SELECT 'bronze.customers', count(*) FROM bronze_customers
UNION ALL SELECT 'bronze.orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze.support_tickets', count(*) FROM bronze_tickets
UNION ALL SELECT * FROM {bronze_to_silver}
UNION ALL SELECT * FROM {silver_to_gold}
