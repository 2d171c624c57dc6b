SELECT r.region_id, r.geo, r.sales_region, r.country, count(s.order_count) AS fact_rows,
       {money_total amount=total_sales} AS total_sales, sum(s.order_count)::BIGINT AS order_count
FROM {entity_region} r
LEFT JOIN {gold_sales_summary} s ON s.sales_region = r.sales_region AND s.country = r.country
GROUP BY ALL
