WITH events AS (
    SELECT *, CASE WHEN operation IS DISTINCT FROM 'delete' THEN to_json(
        [customer_name, segment, industry, region_id, country, account_owner, created_date, sensitivity_tier])::VARCHAR
    END AS state
    FROM (SELECT * FROM {chosen_customers} UNION ALL BY NAME SELECT DISTINCT * FROM customer_changes)
), effective AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY change_seq NULLS FIRST)
)
SELECT customer_id, (count(state) OVER in_order)::INT AS version_no, customer_name, segment, industry, region_id,
       country, account_owner, created_date, sensitivity_tier, committed_at AS valid_from,
       lead(committed_at) OVER in_order AS valid_to, lead(committed_at) OVER in_order IS NULL AS is_current
FROM effective
WINDOW in_order AS (PARTITION BY customer_id ORDER BY change_seq NULLS FIRST)
QUALIFY state IS NOT NULL
