WITH per_table (table_name, names, figures) AS (
    SELECT 'sales_summary', ['total_sales', 'active_customers', 'order_count', 'average_discount_pct'],
           [{money_total amount=total_sales}, sum(active_customers), sum(order_count), avg(average_discount_pct)]
    FROM {gold_sales_summary}
    UNION ALL
    SELECT 'customer_360',
           ['order_count', 'lifetime_sales', 'support_ticket_count', 'average_satisfaction_score',
            'critical_ticket_count'],
           [sum(order_count), {money_total amount=lifetime_sales}, sum(support_ticket_count),
            avg(average_satisfaction_score), sum(critical_ticket_count)]
    FROM {gold_customer_360}
    UNION ALL
    SELECT 'executive_kpis',
           ['total_customers', 'total_sales', 'total_orders', 'total_support_tickets', 'average_satisfaction_score'],
           [total_customers, total_sales, total_orders, total_support_tickets, average_satisfaction_score]
    FROM {gold_executive_kpis}
)
SELECT table_name, column_name, if(starts_with(column_name, 'average_'), 'average', 'sum') AS aggregation,
       aggregate_value
FROM (SELECT table_name, unnest(names) AS column_name, unnest(figures) AS aggregate_value FROM per_table)
