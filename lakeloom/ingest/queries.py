"""Queries that ingest the extract in ``data_dir`` into a new scratch lakehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from lakeloom.concurrency import run_concurrently
from lakeloom.ingest import full_copy
from lakeloom.ingest.history import upsert_history
from lakeloom.operators.combine import union_with_label
from lakeloom.sources.extract import Extract
from lakeloom.sources.keyed_table import KeyedTable
from lakeloom.sources.schemas import BRONZE
from lakeloom.sources.scratch import new_scratch_path


def mirror_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history for point-in-time lookups of owners, countries and tiers."""
    history_table = KeyedTable(
        spark,
        new_scratch_path(spark, "customer-history"),
        ["customer_id", "version_no"],
    )
    upsert_history(Extract(spark, data_dir), "customers", history_table)
    return history_table.read()
