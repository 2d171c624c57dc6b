WITH summary AS {gold_sales_summary}
SELECT p.category, count(s.order_count) AS fact_rows, {money_total amount=total_sales} AS total_sales,
       sum(s.active_customers)::BIGINT AS active_customers, sum(s.order_count)::BIGINT AS order_count
FROM (SELECT DISTINCT category FROM summary) p
LEFT JOIN summary s ON s.category = p.category
GROUP BY ALL
