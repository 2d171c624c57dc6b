SELECT * FROM {mirror_customers}
