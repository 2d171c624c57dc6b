"""Individual Silver and Gold tables, computed directly from the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.medallion import gold, silver
from lakeloom.medallion.tables import Medallion


def silver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained regions, deduplicated deterministically."""
    return Medallion.of_extract(spark, data_dir).regions


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministically deduplicated products with a typed list price."""
    return Medallion.of_extract(spark, data_dir).products


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with a title-cased name, a typed date and region attributes."""
    return Medallion.of_extract(spark, data_dir).customers


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders that have a positive amount after deduplication."""
    return Medallion.of_extract(spark, data_dir).orders


def silver_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed support tickets."""
    return Medallion.of_extract(spark, data_dir).support_tickets


def silver_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders of known customers, enriched with customer, region and product attributes."""
    return Medallion.of_extract(spark, data_dir).customer_orders


def derive_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's amount at list price less discount, and flag mismatches with the booked amount."""
    tables = Medallion.of_extract(spark, data_dir)
    return silver.reconcile_order_amounts(tables.orders, tables.products)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lifetime sales and the latest order date per customer id."""
    return gold.order_summary(Medallion.of_extract(spark, data_dir).orders)


def ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, mean satisfaction and critical tickets per customer id."""
    return gold.ticket_summary(Medallion.of_extract(spark, data_dir).support_tickets)


def gold_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by geography, segment, industry and product category."""
    return Medallion.of_extract(spark, data_dir).sales_summary


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with profile attributes, order totals and support metrics."""
    return Medallion.of_extract(spark, data_dir).customer_360


def gold_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single KPI row and register its source as the ``gold_customer_360`` temporary view."""
    return gold.executive_kpis(
        gold.publish_customer_360(Medallion.of_extract(spark, data_dir).customer_360)
    )
