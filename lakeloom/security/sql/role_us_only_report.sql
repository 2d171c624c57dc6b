SELECT *
FROM {customer_measure_totals gold_customer_360=home_customers} c POSITIONAL JOIN {sales_measure_totals} s
