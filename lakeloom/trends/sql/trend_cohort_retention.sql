WITH dated AS (
    SELECT * FROM {silver_customer_orders} WHERE order_date IS NOT NULL
),
members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM dated GROUP BY customer_id
),
cohorts AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM members GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_customers AS retention,
       {money_total amount=sales_amount} AS total_sales
FROM dated
JOIN members USING (customer_id)
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_customers
