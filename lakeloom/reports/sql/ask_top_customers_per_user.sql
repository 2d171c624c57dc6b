SELECT user_principal_name,
       row_number() OVER (
           PARTITION BY user_principal_name ORDER BY round(lifetime_sales, 2) DESC, customer_id
       )::INTEGER AS rank_no,
       customer_id, customer_name, lifetime_sales
FROM {role_account_owner_rows}
QUALIFY rank_no <= 5
