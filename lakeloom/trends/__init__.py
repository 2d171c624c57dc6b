"""Customer and support trends over time, which the lifetime totals in Gold do not capture."""
