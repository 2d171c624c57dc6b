WITH closed AS (
    SELECT priority, count(*) AS closed_tickets, avg(closed_date - opened_date) AS average_days,
           list_sort(list((closed_date - opened_date)::INTEGER)) AS durations
    FROM {silver_support_tickets}
    WHERE closed_date >= opened_date
    GROUP BY priority
)
SELECT priority, closed_tickets, average_days,
       durations[(50 * closed_tickets + 99) // 100] AS p50_days,
       durations[(90 * closed_tickets + 99) // 100] AS p90_days,
       durations[(99 * closed_tickets + 99) // 100] AS p99_days
FROM closed
