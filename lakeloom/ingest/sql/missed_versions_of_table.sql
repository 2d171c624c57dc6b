-- The ids of an increment table whose newest version was not copied.
SELECT {key} AS row_id, row_version, run_no, modified_at,
       (SELECT max(e.modified_at) FROM {increments} e WHERE e.run_no < v.run_no) AS mark
FROM {marked_increments} v
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_version DESC) = 1 AND NOT copied
