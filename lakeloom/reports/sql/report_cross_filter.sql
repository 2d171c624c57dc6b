WITH summary AS {gold_sales_summary}
SELECT segment AS selected_segment, 'total_sales' AS visual, NULL::VARCHAR AS sales_region,
       NULL::INTEGER AS sales_year, NULL::INTEGER AS sales_month, {money_total amount=total_sales} AS measure_value
FROM summary GROUP BY segment
UNION ALL
SELECT segment, 'active_customers', NULL, NULL, NULL, sum(active_customers) FROM summary GROUP BY segment
UNION ALL
SELECT segment, 'order_count', NULL, NULL, NULL, sum(order_count) FROM summary GROUP BY segment
UNION ALL
SELECT segment, 'sales_by_region', sales_region, NULL, NULL, {money_total amount=total_sales}
FROM summary GROUP BY segment, sales_region
UNION ALL
SELECT segment, 'sales_trend', NULL, sales_year, sales_month, {money_total amount=total_sales}
FROM summary GROUP BY segment, sales_year, sales_month
UNION ALL
SELECT segment, 'average_satisfaction', NULL, NULL, NULL, (SELECT average_satisfaction FROM {customer_measure_totals})
FROM summary GROUP BY segment
