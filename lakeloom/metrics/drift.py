"""Drift between the model's non-additive measures and their values at order and ticket grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    try_divide,
    zeroifnull,
)

from lakeloom.functions.money import exact_sum
from lakeloom.medallion import gold
from lakeloom.metrics.measures import MEASURES
from lakeloom.operators.combine import full_outer_join_all


def compute_sales_drift(
    purchases: DataFrame, by: Sequence[str] = ("sales_region", "sales_year")
) -> DataFrame:
    """Summed active customers beside truly distinct ones, and the mean of mean discounts beside the true mean."""
    model_df = (
        gold.sales_summary(purchases)
        .groupBy(*by)
        .agg(
            MEASURES["total_sales"].of_rows().alias("total_sales"),
            MEASURES["active_customers"].of_rows().alias("model_active_customers"),
            MEASURES["average_discount_pct"].of_rows().alias("model_average_discount"),
        )
    )
    customer_count = count_distinct("customer_id")
    exact_df = purchases.groupBy(*by).agg(
        customer_count.alias("exact_active_customers"),
        try_divide(exact_sum("sales"), customer_count).alias(
            "exact_sales_per_customer"
        ),
        gold.mean_discount().alias("order_average_discount"),
    )
    return full_outer_join_all([model_df, exact_df], by).select(
        *by,
        "total_sales",
        "model_active_customers",
        "exact_active_customers",
        "exact_sales_per_customer",
        "model_average_discount",
        "order_average_discount",
    )


def compute_satisfaction_drift(
    customers: DataFrame, tickets: DataFrame, by: Sequence[str] = ("industry",)
) -> DataFrame:
    """Compare satisfaction averaged over customers, as the model defines it, with the average over tickets."""
    grouped_tickets = tickets.dropna(subset="satisfaction_score").groupBy("customer_id")
    score_totals = grouped_tickets.agg(
        F.sum("satisfaction_score").alias("points"), count("*").alias("scores")
    )
    return (
        customers.join(score_totals, "customer_id", "left")
        .groupBy(*by)
        .agg(
            count("scores").alias("scored_customers"),
            zeroifnull(F.sum("scores")).alias("scored_tickets"),
            avg(col("points") / col("scores")).alias("customer_average"),
            (F.sum("points") / F.sum("scores")).alias("ticket_average"),
        )
    )
