SELECT * REPLACE ({parsed_date text=opened_date} AS opened_date, {parsed_date text=closed_date} AS closed_date)
FROM {chosen_tickets}
