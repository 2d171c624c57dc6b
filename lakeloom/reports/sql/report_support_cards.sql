SELECT support_tickets, average_satisfaction, critical_tickets FROM {customer_measure_totals}
