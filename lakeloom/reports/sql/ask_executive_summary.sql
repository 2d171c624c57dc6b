SELECT k.total_customers AS kpi_total_customers, k.total_sales AS kpi_total_sales, k.total_orders AS kpi_total_orders,
       k.total_support_tickets AS kpi_total_support_tickets,
       k.average_satisfaction_score AS kpi_average_satisfaction_score, s.*, c.*
FROM {gold_executive_kpis} k
POSITIONAL JOIN {sales_measure_totals} s
POSITIONAL JOIN {customer_measure_totals} c
