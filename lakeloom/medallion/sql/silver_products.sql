SELECT * REPLACE (list_price::DOUBLE AS list_price) FROM {chosen_products}
