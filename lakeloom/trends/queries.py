"""Trend queries over the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.medallion.tables import Medallion
from lakeloom.trends import retention, support


def trend_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate and sales of each monthly customer cohort, by months since first order."""
    tables = Medallion.of_extract(spark, data_dir)
    return retention.compute_cohort_retention(tables.orders, tables.ids("customers"))


def trend_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each segment's year-over-year change into new, won-back, expansion, contraction and lost sales."""
    tables = Medallion.of_extract(spark, data_dir)
    return retention.compute_sales_bridge(tables.orders, tables.customers)


def trend_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed and still-open tickets, by priority."""
    return support.compute_daily_backlog(
        Medallion.of_extract(spark, data_dir).support_tickets
    )


def trend_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact p50, p90 and p99 ticket resolution times in days, by priority."""
    return support.compute_resolution_times(
        Medallion.of_extract(spark, data_dir).support_tickets
    )
