-- Every pair of an id and an item built on it, with the least number of links; each id reaches itself by 0.
WITH RECURSIVE paths (origin, item, hops) USING KEY (origin, item) AS (
    SELECT DISTINCT id, id, 0
    FROM (SELECT unnest([item_id, upstream_id]) AS id FROM catalog_lineage)
    WHERE id IS NOT NULL
    UNION ALL
    SELECT DISTINCT p.origin, c.item_id, p.hops + 1
    FROM paths p
    JOIN catalog_lineage c ON c.upstream_id = p.item
    ANTI JOIN recurring.paths seen ON seen.origin = p.origin AND seen.item = c.item_id
)
SELECT * FROM paths
