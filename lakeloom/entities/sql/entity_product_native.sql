SELECT p.*, count(o.order_id) AS order_count, count(DISTINCT o.customer_id) AS buyer_count,
       {money_total amount=sales_amount} AS total_sales
FROM {silver_products} p
LEFT JOIN {silver_orders} o ON o.product_id = p.product_id
GROUP BY ALL
