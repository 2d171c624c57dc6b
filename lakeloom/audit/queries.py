"""Entry points for running each audit on the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.audit import conformed, landed
from lakeloom.medallion.silver import DATE_COLUMNS
from lakeloom.medallion.tables import Medallion
from lakeloom.operators.combine import union_with_label
from lakeloom.sources.extract import SNAPSHOT_NAMES, Extract
from lakeloom.sources.schemas import BRONZE, DATABASE_TABLES


def _union_findings(findings: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(
        "table_name", {SNAPSHOT_NAMES[table]: df for table, df in findings.items()}
    )


def audit_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the primary key and NOT NULL constraints declared by the source databases."""
    source = Extract(spark, data_dir)
    return _union_findings(
        {
            t: landed.count_constraint_violations(source.read(t), BRONZE[t])
            for t in DATABASE_TABLES
        }
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in Bronze, covering both exact duplicates and conflicting records."""
    source = Extract(spark, data_dir)
    return _union_findings(
        {
            t: landed.find_duplicate_keys(source.read(t), schema.key)
            for t, schema in BRONZE.items()
        }
    )


def audit_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw date strings that fail to parse and become null in Silver."""
    source = Extract(spark, data_dir)
    return _union_findings(
        {
            t: landed.find_unparseable_dates(source.read(t), BRONZE[t].key, columns)
            for t, columns in DATE_COLUMNS.items()
        }
    )


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows that reference a missing customer, product or region."""
    return conformed.find_orphans(Medallion.of_extract(spark, data_dir))


def audit_order_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the row count difference between Bronze and the order fact table by source system and cause."""
    return conformed.compute_order_attrition(Medallion.of_extract(spark, data_dir))


def audit_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales across the order fact table, the sales summary and customer 360."""
    tables = Medallion.of_extract(spark, data_dir)
    return conformed.reconcile_gold(
        tables.customer_orders, tables.sales_summary, tables.customer_360
    )
