SELECT origin AS gold_item_id, item AS dependent_id, hops
FROM {downstream_paths}
WHERE hops > 0 AND origin IN (SELECT item_id FROM catalog_lineage WHERE item_type = 'gold_table')
