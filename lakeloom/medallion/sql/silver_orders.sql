SELECT * REPLACE (
    {parsed_date text=order_date} AS order_date,
    discount_pct::DOUBLE AS discount_pct,
    sales_amount::DOUBLE AS sales_amount
)
FROM {chosen_orders}
WHERE sales_amount > 0
