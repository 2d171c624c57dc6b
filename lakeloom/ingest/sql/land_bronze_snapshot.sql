SELECT 'tables/customers' AS bronze_object, count(*) AS row_count FROM bronze_customers
UNION ALL SELECT 'tables/products', count(*) FROM bronze_products
UNION ALL SELECT 'tables/orders', count(*) FROM bronze_orders
UNION ALL SELECT 'tables/support_tickets', count(*) FROM bronze_tickets
UNION ALL SELECT 'files/regions', count(*) FROM bronze_regions
