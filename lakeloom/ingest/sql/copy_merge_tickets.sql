SELECT * FROM {chosen_tickets} WHERE ticket_id NOT IN (SELECT ticket_id FROM ticket_increments)
UNION ALL
SELECT * EXCLUDE (row_version, run_no, modified_at)
FROM ticket_increments
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY row_version DESC) = 1
