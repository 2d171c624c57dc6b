SELECT * EXCLUDE (sensitivity_tier)
         REPLACE (if(length(customer_name) <= 3, '', left(customer_name, 3)) || '****' AS customer_name)
FROM {home_customers}
