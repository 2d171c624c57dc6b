SELECT *
FROM {layer_totals bronze_customers=mirror_customers bronze_products=mirror_products
                   bronze_orders=current_orders bronze_tickets=copy_merge_tickets}
