SELECT * FROM {mirror_products}
