SELECT o.order_id, o.order_date, c.* EXCLUDE (region_id, created_date), o.product_id, p.product_name, p.category,
       o.quantity, o.discount_pct, o.sales_amount, o.channel, o.source_system
FROM {silver_orders} o
JOIN {silver_customers} c ON c.customer_id = o.customer_id
LEFT JOIN {silver_products} p ON p.product_id = o.product_id
