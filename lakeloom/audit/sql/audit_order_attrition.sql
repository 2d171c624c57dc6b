WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id, product_id, order_date, quantity, discount_pct, sales_amount, channel, source_system
    ) AS position
    FROM bronze_orders
)
SELECT source_system,
       CASE WHEN position > 1 THEN 'repeated_id'
            WHEN o.sales_amount IS NULL THEN 'null_amount'
            WHEN o.sales_amount <= 0 THEN 'non_positive_amount'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN p.product_id IS NULL THEN 'kept_unknown_product'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, sum(o.sales_amount)::DECIMAL(28, 2) AS sales_amount
FROM numbered o
LEFT JOIN {silver_customers} c ON c.customer_id = o.customer_id
LEFT JOIN {silver_products} p ON p.product_id = o.product_id
GROUP BY ALL
