SELECT {key} AS key_value, count(*) AS row_count, count(DISTINCT whole_row) AS variant_count
FROM {landed} whole_row
GROUP BY {key}
HAVING count(*) > 1
