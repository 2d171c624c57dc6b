SELECT column_name, 'not_null' AS check_name, row_count, row_count - filled AS violations
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {landed})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
WHERE column_name NOT IN ('closed_date', 'satisfaction_score')
UNION ALL
SELECT '{key}', 'primary_key', count(*), count(*) - count(DISTINCT {key}) FROM {landed}
