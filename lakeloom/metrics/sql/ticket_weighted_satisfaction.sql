WITH by_customer AS (
    SELECT industry, avg(average_satisfaction_score) AS customer_average FROM {gold_customer_360} GROUP BY ALL
),
by_ticket AS (
    SELECT c.industry, count(DISTINCT t.customer_id) AS scored_customers, count(t.ticket_id) AS scored_tickets,
           avg(t.satisfaction_score) AS ticket_average
    FROM {silver_customers} c
    LEFT JOIN {silver_support_tickets} t ON t.customer_id = c.customer_id AND t.satisfaction_score IS NOT NULL
    GROUP BY ALL
)
SELECT t.industry, scored_customers, scored_tickets, customer_average, ticket_average
FROM by_ticket t
JOIN by_customer c ON c.industry IS NOT DISTINCT FROM t.industry
