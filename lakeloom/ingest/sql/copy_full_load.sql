SELECT 'orders' AS table_name, count(*) AS source_rows, count(*) AS bronze_rows,
       count(DISTINCT order_id) AS distinct_ids, sum(sales_amount)::DECIMAL(28, 2) AS control_total
FROM bronze_orders
UNION ALL
SELECT 'support_tickets', count(*), count(*), count(DISTINCT ticket_id), sum(satisfaction_score)::DECIMAL(28, 2)
FROM bronze_tickets
