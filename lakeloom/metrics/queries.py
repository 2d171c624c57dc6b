"""Metric model queries, run against the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.medallion import gold
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics import drift, estimates
from lakeloom.metrics.calendar import aggregate_by_calendar_month
from lakeloom.metrics.drilldown import active_customers_drilldown
from lakeloom.metrics.measures import get_measure_names
from lakeloom.metrics.model import MetricModel
from lakeloom.operators.combine import union_with_label


def measures_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales measures overall and by each standard dimension."""
    return MetricModel.of_extract(spark, data_dir).standard_slices(gold.SALES_SUMMARY)


def measures_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customer measures overall and by each standard dimension."""
    return MetricModel.of_extract(spark, data_dir).standard_slices(gold.CUSTOMER_360)


def model_query_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January to June sales measures for the two largest segments, by country, category and year."""
    return MetricModel.of_extract(spark, data_dir).query(
        gold.SALES_SUMMARY,
        by=["country", "category", "sales_year"],
        measures=get_measure_names(gold.SALES_SUMMARY),
        filters={"segment": ["Key Account", "Mid Market"], "sales_month": range(1, 7)},
    )


def model_default_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the model's default aggregation to every Gold column that has one."""
    model = MetricModel.of_extract(spark, data_dir)
    return union_with_label(
        "table_name", {table: model.default_aggregates(table) for table in gold.TABLES}
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and order counts for every calendar month, including months without sales."""
    return aggregate_by_calendar_month(
        MetricModel.of_extract(spark, data_dir), ["total_sales", "order_count"]
    )


def exact_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the non-additive sales measures with their order-level values, by region and year."""
    return drift.compute_sales_drift(Medallion.of_extract(spark, data_dir).purchases)


def ticket_weighted_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satisfaction averaged over customers and over tickets, by industry."""
    tables = Medallion.of_extract(spark, data_dir)
    return drift.compute_satisfaction_drift(tables.customers, tables.support_tickets)


def approx_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales summary with estimated active customers."""
    return estimates.estimate_sales_summary(
        Medallion.of_extract(spark, data_dir).customer_orders
    )


def approx_active_customers_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct active customers per year, from the overall total down to country. The counts are exact."""
    tables = Medallion.of_extract(spark, data_dir)
    return active_customers_drilldown(tables.orders, tables.customers)


def approx_lifetime_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated median, 90th and 99th percentile of lifetime sales per segment."""
    return estimates.estimate_lifetime_sales_percentiles(
        Medallion.of_extract(spark, data_dir).customer_360
    )
