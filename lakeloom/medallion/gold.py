"""Gold: the monthly sales summary, customer 360 and the executive KPI row.

Silver has one row per order, ticket and customer, so row counts equal distinct id counts. No aggregate
here needs ``DISTINCT``, and hot keys are partially aggregated before the shuffle.

The sales summary is built in two steps. *Purchases* aggregate orders by customer, product category and
month, which reduces even the largest account to a few hundred rows. Each purchases row then represents
exactly one active customer in one summary group.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    month,
    trunc,
    try_divide,
    year,
)

from lakeloom.functions.money import exact_sum
from lakeloom.medallion.silver import with_product
from lakeloom.operators.joins import (
    LOOKUP_BROADCAST_BYTES,
    broadcast_if_fits,
    broadcast_if_small,
    get_input_bytes,
    estimate_max_key_share,
    null_safe_join,
    estimate_task_count,
)
from lakeloom.operators.sieve import should_use_bloom_filter
from lakeloom.sources.scratch import materialize

SALES_SUMMARY = "sales_summary"
CUSTOMER_360 = "customer_360"
EXECUTIVE_KPIS = "executive_kpis"
TABLES = (SALES_SUMMARY, CUSTOMER_360, EXECUTIVE_KPIS)

# The grain of the sales summary.
CUSTOMER_DIMENSIONS = ("geo", "sales_region", "country", "segment", "industry")
ORDER_DIMENSIONS = ("category", "sales_year", "sales_month")
SUMMARY_KEY = (*CUSTOMER_DIMENSIONS, *ORDER_DIMENSIONS)

# Surrogate key that replaces the five customer dimension strings while orders are shuffled.
SLICE_ID = "slice_no"

# Summary measures that are additive across customers.
ADDITIVE_MEASURES = frozenset({"total_sales", "active_customers", "order_count"})

# A summary group with more than this share of the orders is too skewed for a single task.
_MAX_GROUP_SHARE = 0.01

CRITICAL_PRIORITY = "Critical"
CUSTOMER_360_VIEW = "gold_customer_360"


def with_sales_month(orders: DataFrame) -> DataFrame:
    """Add ``sales_year`` and ``sales_month``, which are null when the order date is null."""
    return orders.selectExpr(
        "*", "year(order_date) AS sales_year", "month(order_date) AS sales_month"
    )


def build_purchases_from_fact(
    customer_orders: DataFrame, dimensions: Sequence[str] = CUSTOMER_DIMENSIONS
) -> DataFrame:
    """Build purchases from the materialized order fact, which already includes every dimension."""
    return _aggregate_monthly_totals(customer_orders, *dimensions)


def purchases(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build purchases without the wide fact table by aggregating orders before the customer join."""
    categorized_df = with_product(orders, products.select("product_id", "category"))
    return _join_customer_dimensions(
        _aggregate_monthly_totals(categorized_df), customers
    )


def _join_customer_dimensions(totals_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join the totals to the customer dimensions. Each customer has few rows, so no salting is needed."""
    return totals_df.join(
        broadcast_if_fits(customers.select("customer_id", *CUSTOMER_DIMENSIONS)),
        "customer_id",
    )


def _aggregate_monthly_totals(orders: DataFrame, *dimensions: str) -> DataFrame:
    return (
        with_sales_month(orders)
        .groupBy("customer_id", *ORDER_DIMENSIONS, *dimensions)
        .agg(
            exact_sum("sales_amount").alias("sales"),
            count("*").alias("orders"),
            exact_sum("discount_pct").alias("discount_total"),
            count("discount_pct").alias("discounts"),
        )
    )


def sales_summary(
    customer_purchases: DataFrame, dimensions: Sequence[str] = CUSTOMER_DIMENSIONS
) -> DataFrame:
    """Aggregate sales, distinct customers, orders and mean discount per group. Nulls form their own group."""
    return customer_purchases.groupBy(*dimensions, *ORDER_DIMENSIONS).agg(
        exact_sum("sales").alias("total_sales"),
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        mean_discount().alias("average_discount_pct"),
    )


def assign_slice_ids(df: DataFrame) -> DataFrame:
    """Assign a :data:`SLICE_ID` to each distinct combination of customer dimensions.

    The ids are non-deterministic, so materialize the result.
    """
    return (
        df.select(*CUSTOMER_DIMENSIONS)
        .distinct()
        .withColumn(SLICE_ID, monotonically_increasing_id())
    )


def with_slice_id(df: DataFrame, slice_ids: DataFrame) -> DataFrame:
    """Add each row's slice id from the materialized output of :func:`assign_slice_ids`."""
    return null_safe_join(df, broadcast_if_small(slice_ids), CUSTOMER_DIMENSIONS)


def resolve_slice_ids(df: DataFrame, slice_ids: DataFrame) -> DataFrame:
    """Replace the slice id with its customer dimensions, placed as the leading columns."""
    return df.join(broadcast_if_small(slice_ids), SLICE_ID).select(
        *CUSTOMER_DIMENSIONS, *df.drop(SLICE_ID).columns
    )


def build_summary_by_slice_id(orders: DataFrame, slice_ids: DataFrame) -> DataFrame:
    """Build the :func:`sales_summary` of fact rows by :data:`SLICE_ID`, resolving dimensions after aggregation."""
    return resolve_slice_ids(
        sales_summary(build_purchases_from_fact(orders, [SLICE_ID]), [SLICE_ID]),
        slice_ids,
    )


def build_summary_from_fact(customer_orders: DataFrame) -> DataFrame:
    """Build the :func:`sales_summary` from the materialized order fact, using slice ids if they can be broadcast."""
    slice_ids = materialize(assign_slice_ids(customer_orders))
    if get_input_bytes(slice_ids) > LOOKUP_BROADCAST_BYTES:
        return sales_summary(build_purchases_from_fact(customer_orders))
    return build_summary_by_slice_id(
        _repartition_by_summary_key(with_slice_id(customer_orders, slice_ids)),
        slice_ids,
    )


def _repartition_by_summary_key(orders: DataFrame) -> DataFrame:
    """Repartition a large fact table by summary key, so that purchases and the summary share one shuffle.

    Few orders share a customer, category and month, so partial aggregation before the shuffle spills and
    saves little. It does help with a hot group, so a skewed fact table is returned unchanged.
    """
    group_key = [SLICE_ID, "category", year("order_date"), month("order_date")]
    if (
        not should_use_bloom_filter(orders, [SLICE_ID])
        or estimate_max_key_share(orders, group_key) > _MAX_GROUP_SHARE
    ):
        return orders
    return orders.withColumn("order_date", trunc("order_date", "month")).repartition(
        estimate_task_count(orders), *group_key
    )


def additive_sales(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    columns: Collection[str],
) -> DataFrame:
    """Build a cheaper substitute for the sales summary with only the requested ``columns``.

    The columns must be summary keys or :data:`ADDITIVE_MEASURES`. Sums match those over the summary, with
    one less aggregation. Unless active customers are requested, partial aggregation also reduces the
    orders much further before the shuffle: at best to one row per customer.
    """
    order_dimensions = [
        column
        for column in ORDER_DIMENSIONS
        if column in columns or "active_customers" in columns
    ]
    if "category" in order_dimensions:
        orders = with_product(orders, products.select("product_id", "category"))
    totals_df = (
        with_sales_month(orders)
        .groupBy("customer_id", *order_dimensions)
        .agg(
            exact_sum("sales_amount").alias("total_sales"),
            lit(1).cast("bigint").alias("active_customers"),
            count("*").alias("order_count"),
        )
    )
    return _join_customer_dimensions(totals_df, customers).select(*sorted(columns))


def mean_discount() -> Column:
    """Return an aggregate expression that computes the order-level mean discount from purchases."""
    return try_divide(exact_sum("discount_total"), F.sum("discounts"))


def order_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count, sales and latest order date per customer id, including unknown ids."""
    return orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        exact_sum("sales_amount").alias("lifetime_sales"),
        F.max("order_date").alias("last_order_date"),
    )


def ticket_summary(tickets: DataFrame) -> DataFrame:
    """Tickets, mean satisfaction and critical tickets per customer id, known or not."""
    return tickets.groupBy("customer_id").agg(
        count("*").alias("support_ticket_count"),
        avg("satisfaction_score").alias("average_satisfaction_score"),
        count_if(col("priority") == CRITICAL_PRIORITY).alias("critical_ticket_count"),
    )


def customer_360(
    customers: DataFrame, order_totals: DataFrame, ticket_totals: DataFrame
) -> DataFrame:
    """Left join customers to their :func:`order_summary` and :func:`ticket_summary`.

    Without activity, counts and sales default to 0; last order date and satisfaction stay null.
    """
    profiles = customers.join(order_totals, "customer_id", "left").join(
        ticket_totals, "customer_id", "left"
    )
    return profiles.fillna(
        0,
        [
            "order_count",
            "lifetime_sales",
            "support_ticket_count",
            "critical_ticket_count",
        ],
    )


def publish_customer_360(profiles: DataFrame) -> DataFrame:
    """Register customer 360 as a temporary view and return a DataFrame that reads from it."""
    profiles.createOrReplaceTempView(CUSTOMER_360_VIEW)
    return profiles.sparkSession.table(CUSTOMER_360_VIEW)


def executive_kpis(profiles: DataFrame) -> DataFrame:
    """Aggregate customer 360 into a single KPI row. Satisfaction is averaged over customers, not tickets."""
    return profiles.agg(
        count("customer_id").alias("total_customers"),
        exact_sum("lifetime_sales").alias("total_sales"),
        F.sum("order_count").alias("total_orders"),
        F.sum("support_ticket_count").alias("total_support_tickets"),
        avg("average_satisfaction_score").alias("average_satisfaction_score"),
    )
