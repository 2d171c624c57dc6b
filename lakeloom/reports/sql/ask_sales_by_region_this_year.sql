WITH summary AS {gold_sales_summary}
SELECT sales_region, sales_year, {money_total amount=total_sales} AS total_sales
FROM summary
WHERE sales_year = (SELECT max(sales_year) FROM summary)
GROUP BY ALL
