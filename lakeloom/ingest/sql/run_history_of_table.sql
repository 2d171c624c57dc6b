WITH versions AS (SELECT run_no, modified_at, {key} AS id, copied FROM {marked_increments}),
classified AS (
    SELECT v.*,
           v.id IN (SELECT {key} FROM {snapshot})
           OR EXISTS (FROM versions e WHERE e.copied AND e.id = v.id AND e.run_no < v.run_no) AS known
    FROM versions v
)
SELECT run_no, count(*) FILTER (copied) AS copied_rows, count(*) FILTER (NOT copied) AS late_rows,
       count(DISTINCT id) FILTER (copied AND NOT known) AS inserted_keys,
       count(DISTINCT id) FILTER (copied AND known) AS updated_keys,
       max(max(modified_at)) OVER (ORDER BY run_no) AS high_water_mark
FROM classified
GROUP BY run_no
