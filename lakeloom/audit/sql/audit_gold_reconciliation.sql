WITH entries (route, sales_region, country, segment, sales, orders) AS (
    SELECT 'fact', sales_region, country, segment, sales_amount, 1 FROM {silver_customer_orders}
    UNION ALL SELECT 'summary', sales_region, country, segment, total_sales, order_count FROM {gold_sales_summary}
    UNION ALL SELECT 'customer', sales_region, country, segment, lifetime_sales, order_count FROM {gold_customer_360}
),
compared AS (
    SELECT sales_region, country, segment,
           sum(if(route = 'fact', sales, 0)::DECIMAL(18, 2))::DOUBLE AS fact_sales,
           sum(if(route = 'summary', sales, 0)::DECIMAL(18, 2))::DOUBLE AS summary_sales,
           sum(if(route = 'customer', sales, 0)::DECIMAL(18, 2))::DOUBLE AS customer_sales,
           sum(if(route = 'fact', orders, 0))::BIGINT AS fact_orders,
           sum(if(route = 'summary', orders, 0))::BIGINT AS summary_orders,
           sum(if(route = 'customer', orders, 0))::BIGINT AS customer_orders
    FROM entries
    GROUP BY ALL
)
SELECT *,
       fact_orders = summary_orders AND fact_orders = customer_orders
       AND greatest(fact_sales, summary_sales, customer_sales) - least(fact_sales, summary_sales, customer_sales)
           <= greatest(0.01, greatest(fact_sales, summary_sales, customer_sales) / 1e9) AS agrees
FROM compared
