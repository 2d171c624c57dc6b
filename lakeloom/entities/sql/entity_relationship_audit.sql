SELECT 'customer_located_in' AS relationship, *
FROM {relationship_counts source=gold_customer_360 target=entity_region first=region_id second=region_id}
UNION ALL
SELECT 'customer_has_tickets', *
FROM {relationship_counts source=gold_customer_360 target=gold_customer_360 first=customer_id second=customer_id}
UNION ALL
SELECT 'sales_in_region', *
FROM {relationship_counts source=gold_sales_summary target=entity_region first=sales_region second=country}
UNION ALL
SELECT 'sales_of_product', *
FROM {relationship_counts source=gold_sales_summary target=entity_sales_of_product first=category second=category}
