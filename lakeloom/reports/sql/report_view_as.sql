WITH profiles AS {gold_customer_360},
mapping AS (SELECT DISTINCT * FROM account_owner_map WHERE user_principal_name IS NOT NULL),
viewers AS (
    SELECT 'Account Owner' AS role_name, user_principal_name AS viewer FROM mapping UNION SELECT 'US Only', NULL
), seen AS (
    SELECT 'Account Owner' AS role_name, user_principal_name AS viewer, profiles.*
    FROM profiles JOIN mapping USING (account_owner)
    UNION ALL SELECT 'US Only', NULL, * FROM profiles WHERE country = 'United States'
), carded AS (SELECT * FROM seen UNION ALL BY NAME SELECT * FROM viewers)
SELECT role_name, viewer AS user_principal_name, 'lifetime_by_industry' AS visual, industry AS group_value,
       sum(lifetime_sales) AS measure_value FROM seen GROUP BY ALL
UNION ALL SELECT role_name, viewer, 'lifetime_by_owner', account_owner, sum(lifetime_sales) FROM seen GROUP BY ALL
UNION ALL SELECT role_name, viewer, 'tickets_by_industry', industry, sum(support_ticket_count) FROM seen GROUP BY ALL
UNION ALL SELECT DISTINCT role_name, viewer, 'slicer_country', country, NULL FROM seen
UNION ALL SELECT DISTINCT role_name, viewer, 'slicer_segment', segment, NULL FROM seen
UNION ALL SELECT role_name, viewer, 'support_tickets', NULL, sum(support_ticket_count) FROM carded GROUP BY ALL
UNION ALL SELECT role_name, viewer, 'critical_tickets', NULL, sum(critical_ticket_count) FROM carded GROUP BY ALL
UNION ALL SELECT role_name, viewer, 'average_satisfaction', NULL, avg(average_satisfaction_score) FROM carded GROUP BY ALL
