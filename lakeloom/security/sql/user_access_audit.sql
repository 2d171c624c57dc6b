WITH users AS (
    SELECT user_principal_name, list_has_any(list(role_name), ['SalesManagers', 'db_owner']) AS privileged,
           list_contains(list(role_name), 'Analysts') AS analyst
    FROM role_members
    GROUP BY ALL
)
SELECT user_principal_name, count(customer_id) AS visible_rows, {money_total amount=lifetime_sales} AS visible_sales,
       NOT privileged AS names_masked, NOT analyst AS tier_readable
FROM users
LEFT JOIN {gold_customer_360} c ON privileged OR country = 'United States'
GROUP BY user_principal_name, privileged, analyst
