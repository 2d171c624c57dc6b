WITH sides AS (
    SELECT 'old' AS side, * FROM {gold_sales_summary}
    UNION ALL
    SELECT 'new', * FROM {gold_sales_summary bronze_orders=current_orders}
),
paired AS (
    SELECT geo, sales_region, country, segment, industry, category, sales_year, sales_month,
           CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS change_type,
           max(total_sales) FILTER (side = 'old') AS old_total_sales,
           max(total_sales) FILTER (side = 'new') AS new_total_sales,
           max(active_customers) FILTER (side = 'old') AS old_active_customers,
           max(active_customers) FILTER (side = 'new') AS new_active_customers,
           max(order_count) FILTER (side = 'old') AS old_order_count,
           max(order_count) FILTER (side = 'new') AS new_order_count
    FROM sides
    GROUP BY ALL
)
SELECT *
FROM paired
WHERE change_type <> 'changed' OR round(old_total_sales, 2) <> round(new_total_sales, 2)
   OR old_active_customers <> new_active_customers OR old_order_count <> new_order_count
