SELECT industry, {money_total amount=lifetime_sales} AS lifetime_sales
FROM {gold_customer_360}
GROUP BY ALL
