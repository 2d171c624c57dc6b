"""Reporting layer: report pages and queries for recurring business questions."""
