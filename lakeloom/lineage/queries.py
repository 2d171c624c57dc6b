"""Lineage queries over the catalog of the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.lineage import catalog
from lakeloom.sources.extract import Extract


def lineage_impact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream items affected by a change to each Gold table."""
    affected = catalog.find_dependents(
        Extract(spark, data_dir).read("catalog_lineage"),
        col("item_type") == "gold_table",
    )
    return affected.withColumnRenamed("item_id", "gold_item_id")


def lineage_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root sources of every report and data agent."""
    return catalog.find_root_sources(Extract(spark, data_dir).read("catalog_lineage"))


def lineage_label_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items that are labeled Confidential or inherit the label from an upstream item."""
    labeled = catalog.propagate_label(
        Extract(spark, data_dir).read("catalog_lineage"), "Confidential"
    )
    return labeled.withColumnRenamed("labeled", "confidential")
