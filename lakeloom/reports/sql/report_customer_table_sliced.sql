SELECT *
FROM {report_customer_table}
WHERE country IN ('United States', 'Kestria') AND segment IN ('Key Account', 'Mid Market')
