"""Data quality checks: Bronze validation, rows dropped in Silver, and Gold reconciliation."""
