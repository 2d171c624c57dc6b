SELECT 'order_customer' AS reference_name, order_id AS row_id, customer_id AS missing_id
FROM {silver_orders} o ANTI JOIN {silver_customers} c USING (customer_id)
UNION ALL
SELECT 'order_product', order_id, product_id
FROM {silver_orders} o ANTI JOIN {silver_products} p USING (product_id)
UNION ALL
SELECT 'ticket_customer', ticket_id, customer_id
FROM {silver_support_tickets} t ANTI JOIN {silver_customers} c USING (customer_id)
UNION ALL
SELECT 'customer_region', customer_id, region_id
FROM {silver_customers} c ANTI JOIN {silver_regions} r USING (region_id)
