WITH yearly AS (
    SELECT customer_id, segment, year(order_date)::INTEGER AS sales_year, sum(sales_amount::DECIMAL(18, 2)) AS sales
    FROM {silver_customer_orders}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(y.customer_id, p.customer_id) AS customer_id, coalesce(y.segment, p.segment) AS segment,
           coalesce(y.sales_year, p.sales_year + 1) AS sales_year, y.sales, p.sales AS earlier
    FROM yearly y
    FULL JOIN yearly p ON p.customer_id = y.customer_id AND p.sales_year + 1 = y.sales_year
),
firsts AS (
    SELECT customer_id, min(sales_year) AS first_year FROM yearly GROUP BY ALL
)
SELECT segment, sales_year, coalesce(sum(earlier), 0)::DOUBLE AS prior_sales,
       coalesce(sum(sales) FILTER (sales_year = first_year), 0)::DOUBLE AS new_sales,
       coalesce(sum(sales) FILTER (sales_year > first_year AND earlier IS NULL), 0)::DOUBLE AS won_back_sales,
       coalesce(sum(sales - earlier) FILTER (sales > earlier), 0)::DOUBLE AS expansion_sales,
       coalesce(sum(sales - earlier) FILTER (sales < earlier), 0)::DOUBLE AS contraction_sales,
       coalesce(sum(-earlier) FILTER (sales IS NULL), 0)::DOUBLE AS lost_sales,
       coalesce(sum(sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(sales) FILTER (earlier IS NOT NULL), 0)::DOUBLE / sum(earlier)::DOUBLE AS net_retention
FROM compared
JOIN firsts USING (customer_id)
WHERE sales_year <= (SELECT max(sales_year) FROM yearly)
GROUP BY segment, sales_year
