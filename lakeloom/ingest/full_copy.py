"""Full loads of transactional tables into Bronze, reconciled against the source."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lakeloom.concurrency import run_concurrently
from lakeloom.errors import StorageError
from lakeloom.operators.combine import full_outer_join_all, union_with_label
from lakeloom.sources import TableSource
from lakeloom.sources.lakehouse import Layer

TRANSACTIONAL_TABLES = ("orders", "support_tickets")

# The column summed as each table's control total, for a quick check that two copies match.
CONTROL_COLUMNS = {"orders": "sales_amount", "support_tickets": "satisfaction_score"}


def full_load(
    source: TableSource, bronze: Layer, tables: Sequence[str] = TRANSACTIONAL_TABLES
) -> dict[str, int]:
    """Overwrite each Bronze table with the full source table and return the verified source row counts."""

    def load_table(table: str) -> int:
        source_df = source.read(table)
        bronze.write(table, source_df)
        source_count = source_df.count()
        bronze_count = bronze.read(table).count()
        if bronze_count != source_count:
            raise StorageError(
                f"The copy of {table} has {bronze_count} rows, but the source has {source_count}."
            )
        return source_count

    return dict(
        zip(
            tables,
            run_concurrently(
                bronze.spark, [partial(load_table, table) for table in tables]
            ),
        )
    )


def build_load_report(bronze: Layer, source_counts: Mapping[str, int]) -> DataFrame:
    """Return reconciliation metrics for the Bronze tables alongside the source row counts from :func:`full_load`."""

    def compute_metrics(table: str) -> DataFrame:
        bronze_df = bronze.read(table)
        control_column = (
            col(CONTROL_COLUMNS[table]) if table in CONTROL_COLUMNS else lit(None)
        )
        totals_df = bronze_df.agg(
            lit(source_counts[table]).cast("bigint").alias("source_rows"),
            count("*").alias("bronze_rows"),
            F.sum(control_column).cast("decimal(28,2)").alias("control_total"),
        )
        # Count distinct IDs separately; a combined aggregation would buffer and shuffle every total once per ID.
        id_count_df = bronze_df.agg(
            count_distinct(bronze_df.columns[0]).alias("distinct_ids")
        )
        return full_outer_join_all([totals_df, id_count_df]).select(
            "source_rows", "bronze_rows", "distinct_ids", "control_total"
        )

    return union_with_label(
        "table_name", {table: compute_metrics(table) for table in source_counts}
    )
