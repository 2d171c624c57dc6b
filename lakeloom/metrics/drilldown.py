"""Exact distinct counts of active customers at every level of the geographic hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, grouping, lit, when

from lakeloom.functions.money import exact_sum
from lakeloom.medallion.gold import with_sales_month

GEO_HIERARCHY = ("geo", "sales_region", "country")


def active_customers_drilldown(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up yearly active customers, sales and orders from country to the overall total (``drill_level`` all).

    Orders are aggregated by customer and year before the customer join, which also removes skew from large
    accounts. Each customer has one location, so counting those rows gives the distinct customer count at
    every level. This is exact, and cheaper than merging sketches.
    """
    grouped_orders = with_sales_month(orders).groupBy("customer_id", "sales_year")
    customer_totals = grouped_orders.agg(
        exact_sum("sales_amount").alias("sales"), count("*").alias("orders")
    )
    country_totals = (
        customer_totals.join(customers, "customer_id")
        .groupBy("sales_year", *GEO_HIERARCHY)
        .agg(
            exact_sum("sales").alias("sales"),
            F.sum("orders").alias("orders"),
            count("*").alias("buyers"),
        )
    )
    grouping_sets = [
        ["sales_year", *GEO_HIERARCHY[:depth]]
        for depth in range(len(GEO_HIERARCHY) + 1)
    ]
    drill_level = coalesce(
        *[when(grouping(level) == 0, level) for level in reversed(GEO_HIERARCHY)],
        lit("all")
    )
    rollup_df = country_totals.groupingSets(
        grouping_sets, "sales_year", *GEO_HIERARCHY
    ).agg(
        drill_level.alias("drill_level"),
        exact_sum("sales").alias("total_sales"),
        F.sum("orders").alias("order_count"),
        F.sum("buyers").alias("active_customers"),
    )
    return rollup_df.select(
        "drill_level",
        "sales_year",
        *GEO_HIERARCHY,
        "total_sales",
        "order_count",
        "active_customers"
    )
