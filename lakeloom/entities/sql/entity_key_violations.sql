SELECT region_id, count(*) AS variant_count, sum(r.customer_count)::BIGINT AS customer_count,
       (sum(r.customer_count) - max(r.customer_count))::BIGINT AS minority_customers
FROM {entity_region} r
WHERE region_id IS NOT NULL
GROUP BY region_id
HAVING count(*) > 1
