SELECT CASE WHEN grouping(sales_region) = 0 THEN 'sales_region'
            WHEN grouping(country) = 0 THEN 'country'
            WHEN grouping(segment) = 0 THEN 'segment'
            WHEN grouping(industry) = 0 THEN 'industry'
            WHEN grouping(category) = 0 THEN 'category'
            WHEN grouping(sales_year) = 0 THEN 'sales_year'
            WHEN grouping(sales_month) = 0 THEN 'sales_month'
            ELSE 'all' END AS dimension,
       coalesce(sales_region, country, segment, industry, category, sales_year::VARCHAR, sales_month::VARCHAR)
           AS dimension_value,
       {money_total amount=total_sales} AS total_sales,
       sum(active_customers)::BIGINT AS active_customers, sum(order_count)::BIGINT AS order_count,
       {money_total amount=total_sales} / nullif(sum(active_customers), 0) AS average_sales_per_customer,
       avg(average_discount_pct) AS average_discount_pct
FROM {gold_sales_summary}
GROUP BY GROUPING SETS ((), sales_region, country, segment, industry, category, sales_year, sales_month)
