SELECT customer_id, count(DISTINCT order_id) AS order_count,
       {money_total amount=sales_amount} AS lifetime_sales, max(order_date) AS last_order_date
FROM {silver_orders}
GROUP BY customer_id
