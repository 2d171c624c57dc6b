SELECT total_sales, active_customers, order_count, average_satisfaction
FROM {sales_measure_totals} s POSITIONAL JOIN {customer_measure_totals} c
