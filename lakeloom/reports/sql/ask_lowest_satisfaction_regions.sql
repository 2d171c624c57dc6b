SELECT rank() OVER (ORDER BY round(average_satisfaction, 6))::INTEGER AS rank_no, *
FROM (
    SELECT sales_region, avg(average_satisfaction_score) AS average_satisfaction FROM {gold_customer_360} GROUP BY ALL
)
WHERE average_satisfaction IS NOT NULL
