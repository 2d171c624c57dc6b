SELECT t.*, c.customer_id IS NOT NULL AS customer_known, c.customer_name, c.region_id, c.sales_region, c.country
FROM {silver_support_tickets} t
LEFT JOIN {silver_customers} c ON c.customer_id = t.customer_id
