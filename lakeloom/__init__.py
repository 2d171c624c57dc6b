"""Lakeloom: a customer-analytics lakehouse on Apache Spark."""
