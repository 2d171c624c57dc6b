SELECT industry, sum(support_ticket_count)::BIGINT AS support_tickets
FROM {gold_customer_360}
GROUP BY ALL
