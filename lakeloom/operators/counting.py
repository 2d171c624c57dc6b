"""Counting operators for high-cardinality keys, such as ids.

A plain aggregation holds every key of an input split before the shuffle and, since keys compress well, millions
of keys per task after it. These operators shuffle keys without partial aggregation and scale the partition
count with the table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from lakeloom.operators.joins import (
    build_hot_keys_df,
    null_safe_join,
    estimate_task_count,
)
from lakeloom.operators.sieve import should_use_bloom_filter


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of ``key``, including null. A hot key may be returned more than once."""
    return (
        _count_keys_salted(df, [key])
        .filter((col("_copies") > 1) | col("_salt").isNotNull())
        .select(key)
    )


def count_distinct_per_group(
    df: DataFrame, group_key: str, column: str, alias: str
) -> DataFrame:
    """Return the exact count of distinct non-null ``column`` values per group, in a column named ``alias``."""
    if not should_use_bloom_filter(df, [group_key, column]):
        return df.groupBy(group_key).agg(count_distinct(column).alias(alias))
    hot_value = when(col("_salt").isNotNull(), col(column)).alias("_hot_value")
    partial_counts = (
        _count_keys_salted(df, [group_key, column])
        .groupBy(group_key, hot_value)
        .agg(count(column).alias(alias))
    )
    return partial_counts.groupBy(group_key).agg(
        F.sum(when(col("_hot_value").isNull(), col(alias)).otherwise(1)).alias(alias)
    )


def _count_keys_salted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key as ``_copies``. Hot keys are salted to avoid skew and get one partial count per ``_salt``."""
    hot_keys_df = broadcast(build_hot_keys_df(df, keys).withColumn("_hot", lit(True)))
    salt = when(col("_hot"), spark_partition_id()).alias("_salt")
    salted_df = null_safe_join(df.select(*keys), hot_keys_df, keys, "left").select(
        *keys, salt
    )
    return (
        salted_df.repartition(estimate_task_count(df), *keys, "_salt")
        .groupBy(*keys, "_salt")
        .agg(count("*").alias("_copies"))
    )
