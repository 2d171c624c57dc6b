SELECT *
FROM {gold_customer_360 bronze_customers=mirror_customers bronze_orders=current_orders
                        bronze_tickets=copy_merge_tickets}
