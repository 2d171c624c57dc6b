-- An aggregate: the exact sum of amounts in whole cents.
sum({amount}::DECIMAL(18, 2))::DOUBLE
