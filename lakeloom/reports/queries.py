"""Entry points for report visuals and recurring business questions, computed from the extract in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.metrics.model import MetricModel
from lakeloom.reports import pages, questions, viewers
from lakeloom.reports.pages import CUSTOMER_PAGE, EXECUTIVE_PAGE, SUPPORT_PAGE
from lakeloom.sources.extract import Extract


def report_executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPI cards on the executive page."""
    return pages.compute_cards(MetricModel.of_extract(spark, data_dir), EXECUTIVE_PAGE)


def report_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by sales region."""
    return EXECUTIVE_PAGE["sales_by_region"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by year and month."""
    return EXECUTIVE_PAGE["sales_trend"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by customer segment."""
    return EXECUTIVE_PAGE["sales_by_segment"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive page's visuals, cross-filtered by each segment."""
    return pages.compute_cross_filters(
        MetricModel.of_extract(spark, data_dir), EXECUTIVE_PAGE, "sales_by_segment"
    )


def report_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, tickets and satisfaction by name, segment, industry and country.

    Customers that share all four values are aggregated into one row.
    """
    return CUSTOMER_PAGE["customer_table"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_customer_table_sliced(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: Sequence[str] = ("United States", "Kestria"),
    segments: Sequence[str] = ("Key Account", "Mid Market"),
) -> DataFrame:
    """Return the customer table filtered by the selected slicer values. An empty selection applies no filter."""
    selection = {CUSTOMER_360: {"country": countries, "segment": segments}}
    return CUSTOMER_PAGE["customer_table"].compute(
        MetricModel.of_extract(spark, data_dir), selection
    )


def report_lifetime_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime sales by industry."""
    return CUSTOMER_PAGE["lifetime_by_industry"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_lifetime_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime sales by account owner."""
    return CUSTOMER_PAGE["lifetime_by_owner"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the country and segment slicers."""
    return pages.get_slicer_values(
        MetricModel.of_extract(spark, data_dir), CUSTOMER_PAGE
    )


def report_support_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPI cards on the support page."""
    return pages.compute_cards(MetricModel.of_extract(spark, data_dir), SUPPORT_PAGE)


def report_tickets_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support ticket counts by customer industry."""
    return SUPPORT_PAGE["tickets_by_industry"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_support_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of name, ticket counts and sensitivity tier."""
    return SUPPORT_PAGE["support_detail"].compute(
        MetricModel.of_extract(spark, data_dir)
    )


def report_support_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support page's cards, cross-filtered by each industry."""
    measure_visuals = {
        name: visual for name, visual in SUPPORT_PAGE.items() if visual.measures
    }
    return pages.compute_cross_filters(
        MetricModel.of_extract(spark, data_dir), measure_visuals, "tickets_by_industry"
    )


def report_view_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer charts, slicers and cards as each mapped user and the static United States role see them."""
    owner_map = Extract(spark, data_dir).read("account_owner_map")
    return viewers.compute_visuals_per_viewer(
        MetricModel.of_extract(spark, data_dir), owner_map
    )


def ask_sales_by_region_this_year(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Return sales by region for ``year``, which defaults to the latest year with sales."""
    return questions.sales_by_region(MetricModel.of_extract(spark, data_dir), year)


def ask_best_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the highest average sales per customer."""
    return questions.best_segment(MetricModel.of_extract(spark, data_dir))


def ask_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who are the five customers with the highest lifetime sales?"""
    return questions.top_customers(MetricModel.of_extract(spark, data_dir))


def ask_top_customers_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five customers by lifetime sales, among the accounts they can access."""
    owner_map = Extract(spark, data_dir).read("account_owner_map")
    return questions.top_customers_per_user(
        MetricModel.of_extract(spark, data_dir), owner_map
    )


def ask_industries_by_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How do the industries rank by support tickets?"""
    return questions.industries_by_tickets(MetricModel.of_extract(spark, data_dir))


def ask_lowest_satisfaction_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales regions by average customer satisfaction, lowest first."""
    return questions.regions_by_satisfaction(MetricModel.of_extract(spark, data_dir))


def ask_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPI row together with the totals of all ten measures."""
    return questions.executive_summary(MetricModel.of_extract(spark, data_dir))
