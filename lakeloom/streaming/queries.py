"""Entry points that run each streaming job on the extract in ``data_dir`` until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.extract import Extract
from lakeloom.sources.scratch import new_scratch_path
from lakeloom.streaming.customer_360 import LiveCustomer360
from lakeloom.streaming.live_table import LiveTable
from lakeloom.streaming.mirror import LiveCustomers, LiveMirrorLag, LiveProducts
from lakeloom.streaming.orders import LiveCustomerOrders, LiveSilverOrders
from lakeloom.streaming.sales_summary import LiveSalesSummary


def _run_until_caught_up(
    job_cls: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_cls(
        Extract(spark, data_dir), new_scratch_path(spark, "stream")
    ).catch_up()


def stream_mirror_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed and return the customer replica."""
    return _run_until_caught_up(LiveCustomers, spark, data_dir)


def stream_mirror_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed and return the product replica."""
    return _run_until_caught_up(LiveProducts, spark, data_dir)


def stream_mirror_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replication volume and the number of changes with over a minute of lag, per table and hour."""
    return _run_until_caught_up(LiveMirrorLag, spark, data_dir)


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Bronze order files and return Silver orders."""
    return _run_until_caught_up(LiveSilverOrders, spark, data_dir)


def stream_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order increments and return the order fact table."""
    return _run_until_caught_up(LiveCustomerOrders, spark, data_dir)


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order increments and return the monthly sales summary."""
    return _run_until_caught_up(LiveSalesSummary, spark, data_dir)


def stream_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all customer changes, order increments and ticket increments, and return Customer 360."""
    return _run_until_caught_up(LiveCustomer360, spark, data_dir)
