SELECT order_id, product_id, sales_amount, net::DOUBLE AS derived_amount,
       net <> sales_amount::DECIMAL(18, 2) AS differs
FROM (
    SELECT o.*, round(p.list_price::DECIMAL(24, 2) * o.quantity * (1 - o.discount_pct::DECIMAL(5, 2)), 2) AS net
    FROM {silver_orders} o
    LEFT JOIN {silver_products} p ON p.product_id = o.product_id
)
