WITH summary AS {gold_sales_summary},
counts (entity, row_count, key_count) AS (
    SELECT unnest(['Customer', 'SupportTicket']), count(*), count(DISTINCT customer_id) FROM {gold_customer_360}
    UNION ALL
    SELECT 'Region', count(*), count(DISTINCT row(region_id)) FROM {entity_region}
    UNION ALL
    SELECT 'SalesFact', count(*),
           count(DISTINCT row(geo, sales_region, country, segment, industry, category, sales_year, sales_month))
    FROM summary
    UNION ALL
    SELECT 'Product', count(*), count(DISTINCT row(category)) FROM (SELECT DISTINCT category FROM summary)
)
SELECT *, row_count = key_count AS key_unique FROM counts
