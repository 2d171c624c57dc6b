"""Recurring business questions. Measures are rounded for comparison to detect ties, but returned unrounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col

from lakeloom.functions.money import round_to_cents
from lakeloom.medallion.gold import CUSTOMER_360, EXECUTIVE_KPIS, SALES_SUMMARY
from lakeloom.metrics.measures import get_measure_names
from lakeloom.metrics.model import MetricModel
from lakeloom.operators.combine import full_outer_join_all
from lakeloom.operators.ranking import RANK, rank_with_ties, top, top_n_per_group
from lakeloom.security.owners import OWNER, USER, rows_per_user
from lakeloom.sources.scratch import materialize

_TOP_CUSTOMER_COLUMNS = (RANK, "customer_id", "customer_name", "lifetime_sales")


def sales_by_region(model: MetricModel, year: int | None = None) -> DataFrame:
    """Return sales by region for ``year``. Defaults to the latest year with sales, not the current year."""
    filters = {"sales_year": [] if year is None else [year]}
    yearly_sales = model.query(
        SALES_SUMMARY, ["sales_region", "sales_year"], ["total_sales"], filters
    )
    if year is not None:
        return yearly_sales
    yearly_sales = materialize(yearly_sales)
    return yearly_sales.filter(
        col("sales_year") == yearly_sales.agg(F.max("sales_year")).scalar()
    )


def best_segment(model: MetricModel) -> DataFrame:
    """Return the segment with the highest average sales per customer, breaking ties by ascending name."""
    measure = "average_sales_per_customer"
    segments = model.query(
        SALES_SUMMARY, ["segment"], ["total_sales", "active_customers", measure]
    )
    return top(
        segments, [round_to_cents(measure).desc(), asc_nulls_last("segment")], 1
    ).drop(RANK)


def _lifetime_sales_desc() -> list[Column]:
    return [round_to_cents("lifetime_sales").desc(), asc("customer_id")]


def top_customers(model: MetricModel, n: int = 5) -> DataFrame:
    """The customers with the highest lifetime sales; the least id wins a tie."""
    return top(model.rows(CUSTOMER_360), _lifetime_sales_desc(), n).select(
        *_TOP_CUSTOMER_COLUMNS
    )


def top_customers_per_user(
    model: MetricModel, owner_map: DataFrame, n: int = 5
) -> DataFrame:
    """Return :func:`top_customers` for each user, limited to the accounts they can access.

    A user's top customers are a subset of their mapped owners' top customers, so only those are joined to users.
    """
    top_per_owner = top_n_per_group(
        model.rows(CUSTOMER_360), [OWNER], _lifetime_sales_desc(), n
    ).drop(RANK)
    visible_df = rows_per_user(top_per_owner, owner_map)
    return top_n_per_group(visible_df, [USER], _lifetime_sales_desc(), n).select(
        USER, *_TOP_CUSTOMER_COLUMNS
    )


def industries_by_tickets(model: MetricModel) -> DataFrame:
    """Industries ranked from the most support tickets down."""
    industries = model.query(CUSTOMER_360, ["industry"], ["support_tickets"])
    return rank_with_ties(industries, col("support_tickets"), descending=True)


def regions_by_satisfaction(model: MetricModel) -> DataFrame:
    """Rank sales regions by average satisfaction, lowest first. Regions without a score are excluded."""
    regions = model.query(CUSTOMER_360, ["sales_region"], ["average_satisfaction"])
    scored_df = regions.dropna(subset="average_satisfaction")
    return rank_with_ties(
        scored_df, F.round("average_satisfaction", 6), descending=False
    )


def executive_summary(model: MetricModel) -> DataFrame:
    """Return the KPI row, with columns prefixed ``kpi_``, joined to the totals of all certified measures."""
    kpis = model.rows(EXECUTIVE_KPIS)
    totals = [
        model.query(table, measures=get_measure_names(table))
        for table in (SALES_SUMMARY, CUSTOMER_360)
    ]
    return full_outer_join_all(
        [kpis.toDF(*[f"kpi_{column}" for column in kpis.columns]), *totals]
    )
