-- How the rows of one table match those of another on two columns, which may be the same one twice.
SELECT count(*) AS from_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS ambiguous_rows, count(*) FILTER (matches <> 1) = 0 AS holds
FROM (
    SELECT (SELECT count(*) FROM {target} t WHERE t.{first} = s.{first} AND t.{second} = s.{second}) AS matches
    FROM {source} s
)
