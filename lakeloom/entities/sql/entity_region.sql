SELECT region_id, geo, sales_region, country, count(*) AS customer_count FROM {silver_customers} GROUP BY ALL
