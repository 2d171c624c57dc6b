"""Cross-table checks: referential integrity, dropped orders and reconciliation of totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, stack, when

from lakeloom.functions.money import exact_sum
from lakeloom.medallion.tables import Medallion
from lakeloom.operators.combine import full_outer_join_all, union_all
from lakeloom.operators.joins import broadcast_if_small, dimension_join
from lakeloom.sources.schemas import BRONZE

RECONCILIATION_KEYS = ("sales_region", "country", "segment")
_ABSOLUTE_TOLERANCE = 0.01
_RELATIVE_TOLERANCE = 1e-9


def find_orphans(tables: Medallion) -> DataFrame:
    """Find Silver rows with a null or unmatched customer, product or region key, in one pass per table."""
    orders = _flag_existing_references(
        tables, "orders", tables.orders, "customers", "products"
    )
    tickets = _flag_existing_references(
        tables, "support_tickets", tables.support_tickets, "customers"
    )
    customers = _flag_existing_references(
        tables, "customers", tables.customers, "regions"
    )
    return union_all(
        [
            _find_broken_references(
                orders,
                "order_id",
                order_customer="customer_id",
                order_product="product_id",
            ),
            _find_broken_references(
                tickets, "ticket_id", ticket_customer="customer_id"
            ),
            _find_broken_references(
                customers, "customer_id", customer_region="region_id"
            ),
        ]
    )


def _flag_existing_references(
    tables: Medallion, table: str, df: DataFrame, *parent_tables: str
) -> DataFrame:
    """Add a flag per parent table, e.g. ``product_id_known``: true if the referenced key exists, otherwise null."""
    for parent_table in parent_tables:
        key = BRONZE[parent_table].key
        parent_keys = tables.ids(parent_table).withColumn(f"{key}_known", lit(True))
        if parent_table == "customers":
            df = dimension_join(
                df,
                parent_keys,
                key,
                "left",
                row_id=BRONZE[table].key,
                probe=tables.bronze.read(table),
            )
        else:
            df = df.join(broadcast_if_small(parent_keys), key, "left")
    return df


def _find_broken_references(
    flagged_df: DataFrame, row_id: str, **foreign_keys: str
) -> DataFrame:
    stack_args = [
        value
        for name, key in foreign_keys.items()
        for value in (lit(name), key, f"{key}_known")
    ]
    stack_expr = stack(lit(len(foreign_keys)), *stack_args).alias(
        "reference_name", "missing_id", "known"
    )
    unpivoted_df = flagged_df.select(col(row_id).alias("row_id"), stack_expr)
    return unpivoted_df.filter(col("known").isNull()).select(
        "reference_name", "row_id", "missing_id"
    )


def compute_order_attrition(tables: Medallion) -> DataFrame:
    """Summarize raw order rows by source system and outcome.

    Numbering all rows per id would send a heavily duplicated id to a single task. To avoid this skew, only
    the deduplicated rows are classified, and duplicates are derived by subtracting them from the raw totals.
    """
    deduplicated_df = _flag_existing_references(
        tables, "orders", tables.chosen_rows("orders"), "customers", "products"
    )
    outcome = (
        when(col("sales_amount").isNull(), "null_amount")
        .when(col("sales_amount") <= 0, "non_positive_amount")
        .when(col("customer_id_known").isNull(), "unknown_customer")
        .when(col("product_id_known").isNull(), "kept_unknown_product")
        .otherwise("kept")
    )
    agg_exprs = [
        F.count("*").alias("rows"),
        F.count("sales_amount").alias("priced"),
        F.sum("sales_amount").alias("sales"),
    ]
    raw_totals = tables.bronze.read("orders").groupBy("source_system").agg(*agg_exprs)
    outcome_totals = deduplicated_df.groupBy(
        "source_system", outcome.alias("own_outcome")
    ).agg(*agg_exprs)

    # Count all raw rows as duplicates, then subtract each deduplicated row and add it to its own outcome.
    signed_totals = union_all(
        [
            raw_totals.selectExpr("*", "'repeated_id' AS outcome", "1 AS sign"),
            outcome_totals.selectExpr(
                "*", "stack(2, 'repeated_id', -1, own_outcome, 1) AS (outcome, sign)"
            ),
        ]
    )
    net_totals = signed_totals.groupBy("source_system", "outcome").agg(
        expr("sum(sign * rows) AS row_count"),
        expr(
            "CAST(if(sum(sign * priced) > 0, sum(sign * sales), NULL) AS DECIMAL(28, 2)) AS sales_amount"
        ),
    )
    return net_totals.filter("row_count > 0")


def reconcile_gold(
    customer_orders: DataFrame, sales_summary: DataFrame, customer_360: DataFrame
) -> DataFrame:
    """Compare sales totals and order counts across the three tables and flag whether they match."""
    sources = {
        "fact": (customer_orders, "sales_amount", F.count("*")),
        "summary": (sales_summary, "total_sales", F.sum("order_count")),
        "customer": (customer_360, "lifetime_sales", F.sum("order_count")),
    }
    totals = [
        df.groupBy(*RECONCILIATION_KEYS).agg(
            exact_sum(amount).alias(f"{source}_sales"), count.alias(f"{source}_orders")
        )
        for source, (df, amount, count) in sources.items()
    ]
    sales_cols, order_cols = (
        [f"{source}_{metric}" for source in sources] for metric in ("sales", "orders")
    )
    tolerance = greatest(
        lit(_ABSOLUTE_TOLERANCE), greatest(*sales_cols) * _RELATIVE_TOLERANCE
    )
    sales_diff = F.round(greatest(*sales_cols) - least(*sales_cols), 6)
    is_reconciled = (greatest(*order_cols) == least(*order_cols)) & (
        sales_diff <= tolerance
    )
    joined_df = full_outer_join_all(totals, RECONCILIATION_KEYS).fillna(
        0, sales_cols + order_cols
    )
    return joined_df.select(
        *RECONCILIATION_KEYS, *sales_cols, *order_cols, is_reconciled.alias("agrees")
    )
