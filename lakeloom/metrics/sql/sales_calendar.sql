WITH monthly AS (
    SELECT make_date(sales_year, sales_month, 1) AS month_start,
           {money_total amount=total_sales} AS total_sales, sum(order_count)::BIGINT AS order_count
    FROM {gold_sales_summary}
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly
)
SELECT month_start, year(month_start)::INTEGER AS sales_year, month(month_start)::INTEGER AS sales_month,
       total_sales, order_count
FROM calendar
LEFT JOIN monthly USING (month_start)
