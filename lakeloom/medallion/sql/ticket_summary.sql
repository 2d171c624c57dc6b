SELECT customer_id, count(DISTINCT ticket_id) AS support_ticket_count,
       avg(satisfaction_score) AS average_satisfaction_score,
       count(*) FILTER (priority = 'Critical') AS critical_ticket_count
FROM {silver_support_tickets}
GROUP BY customer_id
