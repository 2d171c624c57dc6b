"""Silver: typed and conformed rows.

The ``conform_`` functions expect raw rows already deduplicated by id, so batch and streaming jobs can
share them regardless of deduplication strategy. Dates may be strings or dates, and amounts may be
decimals or doubles. A value that cannot be cast becomes null instead of failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, initcap

from lakeloom.functions.dates import parse_date
from lakeloom.functions.money import net_amount, round_to_cents
from lakeloom.functions.text import empty_to_null
from lakeloom.operators.dedup import deduplicate_by_key
from lakeloom.operators.joins import broadcast_if_small, dimension_join
from lakeloom.sources.schemas import REGIONS

TABLES = (
    "regions",
    "products",
    "customers",
    "orders",
    "support_tickets",
    "customer_orders",
)

# Output columns of the two denormalized tables, in order.
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "segment",
    "industry",
    "region_id",
    "geo",
    "sales_region",
    "country",
    "account_owner",
    "created_date",
    "sensitivity_tier",
)
CUSTOMER_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "segment",
    "industry",
    "geo",
    "sales_region",
    "country",
    "account_owner",
    "sensitivity_tier",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "discount_pct",
    "sales_amount",
    "channel",
    "source_system",
)

# Columns with non-string types in Silver.
DATE_COLUMNS = {
    "customers": ["created_date"],
    "orders": ["order_date"],
    "support_tickets": ["opened_date", "closed_date"],
}
_NUMBER_TYPES = {
    "list_price": "double",
    "quantity": "int",
    "discount_pct": "double",
    "sales_amount": "double",
    "satisfaction_score": "int",
}


def cast_to_silver_types(raw_df: DataFrame) -> DataFrame:
    """Cast date and numeric columns to their Silver types. Products and tickets need no further conforming."""
    date_casts = {
        c: parse_date(c)
        for columns in DATE_COLUMNS.values()
        for c in columns
        if c in raw_df.columns
    }
    numeric_casts = {
        c: col(c).try_cast(data_type)
        for c, data_type in _NUMBER_TYPES.items()
        if c in raw_df.columns
    }
    return raw_df.withColumns(date_casts | numeric_casts)


def regions(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings in the manually maintained regions file to null and deduplicate by region id."""
    return deduplicate_by_key(
        raw_df.select([empty_to_null(c).alias(c) for c in REGIONS.columns]), REGIONS.key
    )


def conform_customers(raw_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Title-case the name and join the region attributes. A null country falls back to the region's country.

    Columns outside the source schema, such as a change version, are passed through.
    """
    region_attributes = broadcast_if_small(
        regions_df.withColumnRenamed("country", "region_country")
    )
    enriched_df = cast_to_silver_types(raw_df).join(
        region_attributes, "region_id", "left"
    )
    cleaned_columns = {
        "customer_name": initcap("customer_name"),
        "country": coalesce("country", "region_country"),
    }
    extra_columns = [
        column for column in raw_df.columns if column not in CUSTOMER_COLUMNS
    ]
    return enriched_df.withColumns(cleaned_columns).select(
        *CUSTOMER_COLUMNS, *extra_columns
    )


def is_sale() -> Column:
    """Return a predicate that is false for refunds, voided orders and orders with a null amount."""
    return col("sales_amount").isNotNull() & (col("sales_amount") > 0)


def conform_orders(raw_df: DataFrame) -> DataFrame:
    """Cast orders to their Silver types and keep only sales."""
    return cast_to_silver_types(raw_df).filter(is_sale())


def customer_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    raw_orders: DataFrame | None = None,
    columns: Sequence[str] = CUSTOMER_ORDER_COLUMNS,
    min_partitions: int = 0,
) -> DataFrame:
    """Build the order fact: orders of known customers, enriched with customer and product attributes.

    Orders with an unknown product are kept. If ``orders`` is not materialized, ``raw_orders`` is a
    cheaper input for detecting skewed customer ids. A shuffle join uses at least ``min_partitions``
    partitions.
    """
    matched_df = dimension_join(
        orders,
        customers,
        "customer_id",
        "inner",
        row_id="order_id",
        probe=raw_orders,
        tasks=min_partitions,
    )
    return with_product(matched_df, products).select(*columns)


def with_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add the columns of ``products``, which are null for a null or unknown product."""
    return orders.join(broadcast_if_small(products), "product_id", "left")


def reconcile_order_amounts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each order's booked amount with the amount derived from list price, quantity and discount."""
    priced_df = with_product(orders, products)
    return priced_df.withColumn(
        "net", net_amount("list_price", "quantity", "discount_pct")
    ).select(
        "order_id",
        "product_id",
        "sales_amount",
        col("net").cast("double").alias("derived_amount"),
        (col("net") != round_to_cents("sales_amount")).alias("differs"),
    )
