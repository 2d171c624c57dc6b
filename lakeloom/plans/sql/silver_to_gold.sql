SELECT 'gold.sales_summary' AS table_name, count(*) AS row_count FROM {gold_sales_summary}
UNION ALL SELECT 'gold.customer_360', count(*) FROM {gold_customer_360}
UNION ALL SELECT 'gold.executive_kpis', count(*) FROM {gold_executive_kpis}
