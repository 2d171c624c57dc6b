SELECT industry AS selected_industry,
       unnest(['support_tickets', 'average_satisfaction', 'critical_tickets']) AS visual,
       unnest([sum(support_ticket_count), avg(average_satisfaction_score), sum(critical_ticket_count)]) AS measure_value
FROM {gold_customer_360}
GROUP BY industry
