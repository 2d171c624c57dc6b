SELECT 'country' AS slicer, country AS slicer_value FROM {silver_customers}
UNION
SELECT 'segment', segment FROM {silver_customers}
