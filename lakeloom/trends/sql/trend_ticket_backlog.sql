WITH tickets AS (
    SELECT * FROM {silver_support_tickets}
    WHERE opened_date IS NOT NULL AND (closed_date IS NULL OR closed_date >= opened_date)
),
spans AS (
    SELECT priority, min(opened_date) AS first_day, max(coalesce(closed_date, opened_date)) AS last_day
    FROM tickets
    GROUP BY ALL
),
calendar AS (
    SELECT priority, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT c.priority, c.day, count(*) FILTER (opened_date = c.day) AS opened,
       count(*) FILTER (closed_date = c.day) AS closed,
       count(*) FILTER (closed_date IS NULL OR closed_date > c.day) AS open_tickets
FROM calendar c
JOIN tickets t ON t.priority IS NOT DISTINCT FROM c.priority AND t.opened_date <= c.day
GROUP BY c.priority, c.day
