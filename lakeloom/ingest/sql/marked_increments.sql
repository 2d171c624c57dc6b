-- The distinct versions of an increment table, and whether each lies past the mark of the earlier runs.
SELECT DISTINCT i.*,
       coalesce(
           i.modified_at > (SELECT max(e.modified_at) FROM {increments} e WHERE e.run_no < i.run_no), true
       ) AS copied
FROM {increments} i
