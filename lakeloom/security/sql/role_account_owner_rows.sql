SELECT DISTINCT user_principal_name, customer_id, customer_name, account_owner, lifetime_sales
FROM {gold_customer_360} c
JOIN account_owner_map USING (account_owner)
WHERE user_principal_name IS NOT NULL
