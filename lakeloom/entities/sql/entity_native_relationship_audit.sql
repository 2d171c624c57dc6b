SELECT 'order_placed_by' AS relationship, *
FROM {relationship_counts source=silver_orders target=silver_customers first=customer_id second=customer_id}
UNION ALL
SELECT 'order_of_product', *
FROM {relationship_counts source=silver_orders target=silver_products first=product_id second=product_id}
UNION ALL
SELECT 'ticket_raised_by', *
FROM {relationship_counts source=silver_support_tickets target=silver_customers first=customer_id second=customer_id}
