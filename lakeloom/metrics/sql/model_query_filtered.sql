SELECT country, category, sales_year, {money_total amount=total_sales} AS total_sales,
       sum(active_customers)::BIGINT AS active_customers, sum(order_count)::BIGINT AS order_count,
       {money_total amount=total_sales} / nullif(sum(active_customers), 0) AS average_sales_per_customer,
       avg(average_discount_pct) AS average_discount_pct
FROM {gold_sales_summary}
WHERE segment IN ('Key Account', 'Mid Market') AND sales_month BETWEEN 1 AND 6
GROUP BY ALL
