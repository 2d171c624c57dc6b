WITH changes AS (
    SELECT 'customers' AS table_name, change_seq, operation, committed_at, landed_at FROM customer_changes
    UNION
    SELECT 'products', change_seq, operation, committed_at, landed_at FROM product_changes
),
timed AS (SELECT *, (epoch_us(landed_at) - epoch_us(committed_at)) / 1e6 AS lag_seconds FROM changes)
SELECT table_name, to_timestamp(floor(epoch_us(committed_at) / 3600e6) * 3600) AS hour_start,
       count(*) AS change_count, count(*) FILTER (operation = 'delete') AS delete_count,
       count(*) FILTER (lag_seconds > 60) AS late_count, max(lag_seconds) AS max_lag_seconds
FROM timed
GROUP BY ALL
