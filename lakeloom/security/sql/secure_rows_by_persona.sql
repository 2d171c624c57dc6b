SELECT unnest(['SalesManagers', 'db_owner']) AS persona, customer_id, customer_name, country FROM {silver_customers}
UNION ALL
SELECT 'Analysts', customer_id, customer_name, country FROM {secure_analyst_view}
