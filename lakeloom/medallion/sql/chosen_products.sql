-- The least raw row of every product id.
SELECT * FROM {bronze_products}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, list_price) = 1
