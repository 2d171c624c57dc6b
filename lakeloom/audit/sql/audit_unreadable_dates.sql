WITH texts (table_name, column_name, row_id, raw_value) AS (
    SELECT 'bronze_customers', 'created_date', customer_id, created_date FROM bronze_customers
    UNION ALL SELECT 'bronze_orders', 'order_date', order_id, order_date FROM bronze_orders
    UNION ALL SELECT 'bronze_tickets', 'opened_date', ticket_id, opened_date FROM bronze_tickets
    UNION ALL SELECT 'bronze_tickets', 'closed_date', ticket_id, closed_date FROM bronze_tickets
)
SELECT *, count(*) AS row_count
FROM texts
WHERE raw_value IS NOT NULL AND {parsed_date text=raw_value} IS NULL
GROUP BY ALL
