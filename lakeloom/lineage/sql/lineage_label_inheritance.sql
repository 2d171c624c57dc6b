WITH nearest AS (
    SELECT *
    FROM {downstream_paths}
    WHERE origin IN (SELECT item_id FROM catalog_lineage WHERE sensitivity_label = 'Confidential')
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY hops, origin) = 1
)
SELECT DISTINCT c.item_id, n.origin IS NOT NULL AS confidential, n.origin AS origin_id, n.hops
FROM catalog_lineage c
LEFT JOIN nearest n ON n.item = c.item_id
