SELECT item AS item_id, origin AS root_id, hops, origin IN (SELECT item_id FROM catalog_lineage) AS root_in_catalog
FROM {downstream_paths}
WHERE hops > 0
  AND item IN (SELECT item_id FROM catalog_lineage WHERE item_type IN ('report', 'data_agent'))
  AND origin NOT IN (SELECT item_id FROM catalog_lineage WHERE upstream_id IS NOT NULL)
