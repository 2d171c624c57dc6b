SELECT sales_region, {money_total amount=total_sales} AS total_sales
FROM {gold_sales_summary}
GROUP BY ALL
