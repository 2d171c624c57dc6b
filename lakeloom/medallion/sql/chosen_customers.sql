-- The least raw row of every customer id.
SELECT * FROM {bronze_customers}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_name, segment, industry, region_id, country, account_owner, created_date, sensitivity_tier
) = 1
