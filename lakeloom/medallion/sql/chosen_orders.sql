-- The least raw row of every order id.
SELECT * FROM {bronze_orders}
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id, product_id, order_date, quantity, discount_pct, sales_amount, channel, source_system
) = 1
