-- The least raw row of every ticket id.
SELECT * FROM {bronze_tickets}
QUALIFY row_number() OVER (
    PARTITION BY ticket_id ORDER BY customer_id, opened_date, closed_date, priority, category, satisfaction_score
) = 1
