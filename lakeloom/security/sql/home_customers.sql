SELECT * FROM {gold_customer_360} WHERE country = 'United States'
