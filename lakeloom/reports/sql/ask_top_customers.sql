SELECT row_number() OVER (ORDER BY round(lifetime_sales, 2) DESC, customer_id)::INTEGER AS rank_no,
       customer_id, customer_name, lifetime_sales
FROM {gold_customer_360}
QUALIFY rank_no <= 5
