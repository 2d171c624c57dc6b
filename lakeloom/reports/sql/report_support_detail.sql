SELECT DISTINCT customer_name, support_ticket_count, critical_ticket_count, sensitivity_tier
FROM {gold_customer_360}
