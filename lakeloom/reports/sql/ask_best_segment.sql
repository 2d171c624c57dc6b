WITH segments AS (
    SELECT segment, {money_total amount=total_sales} AS total_sales, sum(active_customers)::BIGINT AS active_customers
    FROM {gold_sales_summary}
    GROUP BY ALL
)
SELECT *, total_sales / active_customers AS average_sales_per_customer
FROM segments
ORDER BY round(average_sales_per_customer, 2) DESC, segment
LIMIT 1
