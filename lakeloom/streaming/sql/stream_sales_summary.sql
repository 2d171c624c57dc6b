SELECT * FROM {gold_sales_summary bronze_orders=current_orders}
