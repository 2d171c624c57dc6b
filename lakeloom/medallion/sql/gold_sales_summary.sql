SELECT geo, sales_region, country, segment, industry, category,
       year(order_date)::INTEGER AS sales_year, month(order_date)::INTEGER AS sales_month,
       {money_total amount=sales_amount} AS total_sales, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS order_count, avg(discount_pct) AS average_discount_pct
FROM {silver_customer_orders}
GROUP BY ALL
