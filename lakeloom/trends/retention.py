"""Customer retention and its effect on sales.

Orders are pre-aggregated by customer and period. This reduces even the largest account to a few dozen rows, so
the per-customer window and the customer join need no salting. As in Gold, only orders from known customers
are included. Orders with a null date cannot be assigned to a period and are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    months_between,
    trunc,
    try_divide,
    when,
    year,
)

from lakeloom.functions.money import exact_sum
from lakeloom.operators.joins import broadcast_if_fits

# Mutually exclusive conditions that classify a customer's year-over-year sales change.
_MOVEMENTS = {
    "new_sales": "sales_year = first_year",
    "won_back_sales": "sales_year > first_year AND prior_sales = 0",
    "expansion_sales": "prior_sales > 0 AND sales > prior_sales",
    "contraction_sales": "sales > 0 AND sales < prior_sales",
    "lost_sales": "sales = 0",
}


def compute_cohort_retention(
    orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return cohort size, active customers, retention rate and sales per first-order month and ``months_since``.

    Months in which a cohort has no active customers are omitted.
    """
    monthly_df = _aggregate_sales_by_period(
        orders_df, customers_df.select("customer_id"), trunc("order_date", "month")
    )
    cohort_month = F.min("period").over(Window.partitionBy("customer_id"))
    months_since = (
        months_between("period", "cohort_month").cast("int").alias("months_since")
    )
    activity_df = (
        monthly_df.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            exact_sum("sales").alias("total_sales"),
        )
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohorts_df = activity_df.withColumn(
        "cohort_customers",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts_df.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        "active_customers / cohort_customers AS retention",
        "total_sales",
    )


def compute_sales_bridge(
    orders_df: DataFrame, customers_df: DataFrame, group_col: str = "segment"
) -> DataFrame:
    """Return the five signed movements that reconcile ``prior_sales`` to ``total_sales``, per group and year.

    ``net_retention`` is current-year sales to the prior year's customers divided by prior-year sales. The bridge
    ends at the latest year with sales. If that year is incomplete, customers who have not ordered yet count as lost.
    """
    yearly_df = _aggregate_sales_by_period(
        orders_df, customers_df.select("customer_id", group_col), year("order_date")
    )
    # Also emit each year's sales as the next year's prior sales, so lost customers get a row without a self-join.
    stack_expr = "stack(2, period, sales, 0D, period + 1, 0D, sales) AS (sales_year, sales, prior_sales)"
    yoy_df = (
        yearly_df.withColumn(
            "first_year", F.min("period").over(Window.partitionBy("customer_id"))
        )
        .selectExpr("customer_id", group_col, "first_year", stack_expr)
        .groupBy("customer_id", group_col, "first_year", "sales_year")
        .agg(F.sum("sales").alias("sales"), F.sum("prior_sales").alias("prior_sales"))
    )
    sales_delta = F.round(col("sales") - col("prior_sales"), 2)
    movements_df = yoy_df.withColumns(
        {
            name: when(expr(condition), sales_delta).otherwise(0)
            for name, condition in _MOVEMENTS.items()
        }
    )
    bridge_df = movements_df.groupBy(group_col, "sales_year").agg(
        *[exact_sum(name).alias(name) for name in ("prior_sales", *_MOVEMENTS)],
        exact_sum("sales").alias("total_sales")
    )
    # An unpartitioned window is safe here: the data is already aggregated to one row per group and year.
    is_after_last_sales_year = col("sales_year") == F.max("sales_year").over(
        Window.partitionBy()
    )
    retained_sales = expr(
        "prior_sales + expansion_sales + contraction_sales + lost_sales"
    )
    in_range_df = bridge_df.withColumn("past_the_end", is_after_last_sales_year).filter(
        "NOT past_the_end"
    )
    return in_range_df.select(
        *bridge_df.columns,
        try_divide(retained_sales, "prior_sales").alias("net_retention")
    )


def _aggregate_sales_by_period(
    orders_df: DataFrame, customers_df: DataFrame, period: Column
) -> DataFrame:
    dated_df = orders_df.dropna(subset="order_date")
    totals_df = dated_df.groupBy("customer_id", period.alias("period")).agg(
        exact_sum("sales_amount").alias("sales")
    )
    return totals_df.join(broadcast_if_fits(customers_df), "customer_id")
