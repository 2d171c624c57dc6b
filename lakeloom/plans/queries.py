"""Entry points for multi-stage jobs. Each reads the extract in ``data_dir`` and writes to a new scratch lakehouse."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from lakeloom.medallion.gold import SALES_SUMMARY
from lakeloom.operators.combine import union_with_label
from lakeloom.plans.restatement import merge_increments
from lakeloom.sources.extract import Extract
from lakeloom.sources.scratch import materialize, new_scratch_path
from lakeloom.streaming.sales_summary import LiveSalesSummary


def refresh_sales_summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order increments into the stored sales summary and return the restated groups."""
    source = Extract(spark, data_dir)
    summary = LiveSalesSummary(source, new_scratch_path(spark, "sales-summary"))
    summary.load()
    return merge_increments(summary, source.read("order_increments"))
