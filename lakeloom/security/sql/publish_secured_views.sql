WITH cases AS (
    SELECT persona, unnest([true, false]) AS policy_on
    FROM (SELECT unnest(['SalesManagers', 'db_owner', 'Analysts']) AS persona)
)
SELECT persona, policy_on, count(customer_id) AS visible_rows, {money_total amount=lifetime_sales} AS visible_sales,
       persona = 'Analysts' AS names_masked, persona <> 'Analysts' AS tier_readable
FROM cases
LEFT JOIN {gold_customer_360} c ON persona <> 'Analysts' OR NOT policy_on OR country = 'United States'
GROUP BY persona, policy_on
