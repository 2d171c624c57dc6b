-- Rows and sales of every Silver and Gold table.
SELECT 'silver.regions' AS table_name, count(*) AS row_count, NULL::DOUBLE AS sales_total FROM {silver_regions}
UNION ALL SELECT 'silver.products', count(*), NULL FROM {silver_products}
UNION ALL SELECT 'silver.customers', count(*), NULL FROM {silver_customers}
UNION ALL SELECT 'silver.orders', count(*), {money_total amount=sales_amount} FROM {silver_orders}
UNION ALL SELECT 'silver.support_tickets', count(*), NULL FROM {silver_support_tickets}
UNION ALL SELECT 'silver.customer_orders', count(*), {money_total amount=sales_amount} FROM {silver_customer_orders}
UNION ALL SELECT 'gold.sales_summary', count(*), {money_total amount=total_sales} FROM {gold_sales_summary}
UNION ALL SELECT 'gold.customer_360', count(*), {money_total amount=lifetime_sales} FROM {gold_customer_360}
UNION ALL SELECT 'gold.executive_kpis', count(*), {money_total amount=total_sales} FROM {gold_executive_kpis}
