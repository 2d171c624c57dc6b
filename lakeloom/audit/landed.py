"""Single-table checks on raw data, for issues that should be fixed in the source system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from lakeloom.functions.dates import parse_date
from lakeloom.operators.combine import full_outer_join_all
from lakeloom.sources.schemas import TableSchema


def count_constraint_violations(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Count violations of the declared NOT NULL and primary key constraints, returning one row per constraint."""
    required_cols = [
        column for column in schema.columns if column not in schema.optional
    ]
    # Aggregate separately so that the distinct count shuffles only the key column.
    non_null_counts = df.selectExpr(
        "count(*) AS row_count",
        *[f"count({column}) AS {column}" for column in required_cols],
    )
    distinct_key_count = (
        df.select(schema.key).distinct().selectExpr("count(*) AS distinct_keys")
    )

    checks = [(column, "not_null", column) for column in required_cols] + [
        (schema.key, "primary_key", "distinct_keys")
    ]
    findings = [
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            col("row_count"),
            (col("row_count") - col(valid_count_col)).alias("violations"),
        )
        for column, check, valid_count_col in checks
    ]
    return full_outer_join_all([non_null_counts, distinct_key_count]).select(
        inline(array(findings))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys. ``variant_count`` is 1 for exact duplicates and higher for conflicting records."""
    variants = df.groupBy(df.columns).count()
    by_key = variants.groupBy(col(key).alias("key_value"))
    return by_key.agg(
        F.sum("count").alias("row_count"), count("*").alias("variant_count")
    ).filter("row_count > 1")


def find_unparseable_dates(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Find non-null date strings that parse to null, along with their row ids."""
    unpivoted_df = df.unpivot(
        col(key).alias("row_id"), columns, "column_name", "raw_value"
    )
    invalid_df = unpivoted_df.filter(
        col("raw_value").isNotNull() & parse_date("raw_value").isNull()
    )
    return invalid_df.groupBy("column_name", "row_id", "raw_value").agg(
        count("*").alias("row_count")
    )
