SELECT * FROM {chosen_products} WHERE product_id NOT IN (SELECT product_id FROM product_changes)
UNION ALL
SELECT * EXCLUDE (change_seq, operation, committed_at, landed_at)
FROM product_changes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_seq DESC) = 1 AND operation <> 'delete'
