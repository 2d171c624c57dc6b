SELECT CASE WHEN grouping(country) = 0 THEN 'country'
            WHEN grouping(sales_region) = 0 THEN 'sales_region'
            WHEN grouping(geo) = 0 THEN 'geo'
            ELSE 'all' END AS drill_level,
       year(order_date)::INTEGER AS sales_year, geo, sales_region, country,
       {money_total amount=sales_amount} AS total_sales, count(*) AS order_count,
       count(DISTINCT customer_id) AS active_customers
FROM {silver_customer_orders}
GROUP BY sales_year, ROLLUP (geo, sales_region, country)
