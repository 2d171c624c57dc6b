SELECT * FROM {current_orders order_increments=copied_order_increments}
