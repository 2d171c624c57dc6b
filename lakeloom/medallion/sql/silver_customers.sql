-- DuckDB maps case one character to one, so letters with special casing rules are covered by unit tests.
SELECT c.customer_id,
       array_to_string(
           list_transform(string_split(c.customer_name, ' '), lambda word: upper(word[1]) || lower(word[2:])), ' '
       ) AS customer_name,
       c.segment, c.industry, c.region_id, r.geo, r.sales_region, coalesce(c.country, r.country) AS country,
       c.account_owner, {parsed_date text=created_date} AS created_date, c.sensitivity_tier
FROM {chosen_customers} c
LEFT JOIN {silver_regions} r ON r.region_id = c.region_id
