SELECT * FROM {silver_customer_orders bronze_orders=current_orders}
