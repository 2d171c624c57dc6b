"""Opt-in approximate aggregates using mergeable sketches, whose size per group is bounded regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    explode,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
)

from lakeloom.functions.money import exact_sum
from lakeloom.medallion import gold

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def estimate_sales_summary(
    customer_orders: DataFrame, standard_error: float = 0.05
) -> DataFrame:
    """Build the sales summary with ``active_customers`` estimated by HyperLogLog++; all other columns are exact.

    The exact summary shuffles one row per customer and group. This shuffles one per task and group. The default
    is the smallest sketch, about 400 bytes, that keeps 95% of large groups within 10% of their true count.
    """
    approx_customer_count = approx_count_distinct("customer_id", standard_error)
    return (
        gold.with_sales_month(customer_orders)
        .groupBy(*gold.SUMMARY_KEY)
        .agg(
            exact_sum("sales_amount").alias("total_sales"),
            least(approx_customer_count, count("*")).alias("active_customers"),
            count("*").alias("order_count"),
            try_divide(exact_sum("discount_pct"), count("discount_pct")).alias(
                "average_discount_pct"
            ),
        )
    )


def estimate_lifetime_sales_percentiles(
    profiles: DataFrame, by: str = "segment", percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Per group and percentile, the lifetime sales of a customer at nearly that rank."""
    quantiles = percentile_approx(
        "lifetime_sales",
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    aggregated_df = profiles.groupBy(by).agg(
        count("*").alias("customer_count"), quantiles.alias("values")
    )
    percentile_entries = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("percentile", "lifetime_sales")
    return aggregated_df.select(by, "customer_count", percentile_entries).select(
        by, "percentile", "customer_count", "lifetime_sales"
    )
