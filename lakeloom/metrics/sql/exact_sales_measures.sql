WITH modelled AS (
    SELECT sales_region, sales_year, {money_total amount=total_sales} AS total_sales,
           sum(active_customers)::BIGINT AS customers, avg(average_discount_pct) AS discount
    FROM {gold_sales_summary}
    GROUP BY ALL
),
exact AS (
    SELECT sales_region, year(order_date) AS sales_year, count(DISTINCT customer_id) AS customers,
           avg(discount_pct) AS discount
    FROM {silver_customer_orders}
    GROUP BY ALL
)
SELECT m.sales_region, m.sales_year, m.total_sales, m.customers AS model_active_customers,
       e.customers AS exact_active_customers, m.total_sales / e.customers AS exact_sales_per_customer,
       m.discount AS model_average_discount, e.discount AS order_average_discount
FROM modelled m
JOIN exact e ON e.sales_region IS NOT DISTINCT FROM m.sales_region AND e.sales_year IS NOT DISTINCT FROM m.sales_year
