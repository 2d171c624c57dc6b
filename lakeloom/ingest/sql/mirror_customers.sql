SELECT * FROM {chosen_customers} WHERE customer_id NOT IN (SELECT customer_id FROM customer_changes)
UNION ALL
SELECT * EXCLUDE (change_seq, operation, committed_at, landed_at)
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1 AND operation <> 'delete'
