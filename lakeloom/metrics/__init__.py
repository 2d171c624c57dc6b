"""The metric model: certified measures over Gold, and comparisons with exact and approximate values."""
