SELECT 'silver.regions' AS table_name, count(*) AS row_count FROM {silver_regions}
UNION ALL SELECT 'silver.products', count(*) FROM {silver_products}
UNION ALL SELECT 'silver.customers', count(*) FROM {silver_customers}
UNION ALL SELECT 'silver.orders', count(*) FROM {silver_orders}
UNION ALL SELECT 'silver.support_tickets', count(*) FROM {silver_support_tickets}
UNION ALL SELECT 'silver.customer_orders', count(*) FROM {silver_customer_orders}
