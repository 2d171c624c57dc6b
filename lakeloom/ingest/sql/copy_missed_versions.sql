SELECT 'orders' AS table_name, * FROM {missed_versions_of_table increments=order_increments key=order_id}
UNION ALL
SELECT 'support_tickets', * FROM {missed_versions_of_table increments=ticket_increments key=ticket_id}
