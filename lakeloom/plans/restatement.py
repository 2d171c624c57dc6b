"""Detect changes to published sales figures caused by a batch of order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lakeloom.functions.money import round_to_cents
from lakeloom.medallion.gold import SUMMARY_KEY
from lakeloom.operators.combine import full_outer_join_all
from lakeloom.streaming.sales_summary import LiveSalesSummary

_MEASURE_COLUMNS = ("total_sales", "active_customers", "order_count")


def merge_increments(summary: LiveSalesSummary, increments: DataFrame) -> DataFrame:
    """Update the stored summary with a batch of order increments and return the restated groups."""
    old_df = summary.table.read()
    summary.apply(increments)
    return find_restated_groups(old_df, summary.table.read())


def find_restated_groups(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the groups that were added, removed or changed between two snapshots of the sales summary."""
    joined_df = full_outer_join_all(
        [_prefix_measures("old", old_df), _prefix_measures("new", new_df)], SUMMARY_KEY
    )
    has_changed = (
        (col("old_order_count") != col("new_order_count"))
        | (col("old_active_customers") != col("new_active_customers"))
        | (round_to_cents("old_total_sales") != round_to_cents("new_total_sales"))
    )
    change_type = (
        when(col("old_order_count").isNull(), "added")
        .when(col("new_order_count").isNull(), "removed")
        .when(has_changed, "changed")
    )
    measure_cols = [
        f"{prefix}_{measure}"
        for measure in _MEASURE_COLUMNS
        for prefix in ("old", "new")
    ]
    return joined_df.select(
        *SUMMARY_KEY, change_type.alias("change_type"), *measure_cols
    ).dropna(subset="change_type")


def _prefix_measures(prefix: str, df: DataFrame) -> DataFrame:
    return df.select(
        *SUMMARY_KEY,
        *[col(measure).alias(f"{prefix}_{measure}") for measure in _MEASURE_COLUMNS],
    )
