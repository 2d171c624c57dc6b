-- Every order at its newest version.
SELECT * FROM {chosen_orders} WHERE order_id NOT IN (SELECT order_id FROM {order_increments})
UNION ALL
SELECT * EXCLUDE (row_version, run_no, modified_at)
FROM {order_increments}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_version DESC) = 1
