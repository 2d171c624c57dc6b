"""Equi-joins that handle skewed and null join keys.

Input size is checked before every broadcast, with a fallback to a shuffle join above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Broadcast threshold for lookup tables, in bytes on disk.
LOOKUP_BROADCAST_BYTES = 10 * 2**20

# Target on-disk bytes per task when sizing a shuffle from its input: one or two million narrow rows.
_BYTES_PER_TASK = 16 * 2**20

_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 10_000
_MAX_HOT_KEYS = 100
_SALTS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` without triggering a Spark job.

    This bounds the size of a DataFrame built from filters, deduplication or lookups without fan-out. Spark's
    own estimate is unusable for those, because it sizes any join as the product of its inputs.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that bounds the input per task. Requires a known input size. Triggers no Spark job."""
    return max(
        get_shuffle_partitions(df.sparkSession), get_input_bytes(df) // _BYTES_PER_TASK
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the inputs of ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return get_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def broadcast_if_small(
    lookup_df: DataFrame, limit: int = LOOKUP_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table expected to stay small, such as regions, if within ``limit`` bytes."""
    return broadcast(lookup_df) if get_input_bytes(lookup_df) <= limit else lookup_df


def dimension_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str,
    *,
    row_id: str,
    probe: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join a fact table to a potentially large dimension table, handling skewed join keys.

    If the dimension fits the session's broadcast threshold, the facts are not shuffled. Otherwise, their hot
    keys are detected and salted. ``probe`` is an optional DataFrame with the same keys that is cheaper to scan.
    """
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), key, how)
    hot_keys = find_hot_keys(fact_df if probe is None else probe, key)
    return salted_join(
        fact_df, dim_df, key, how, row_id=row_id, hot=hot_keys, tasks=tasks
    )


def estimate_max_key_share(df: DataFrame, key: Sequence[str | Column]) -> float:
    """Estimate the most frequent key's share of rows to guide partitioning. Return 1 if the sample is empty."""
    key_counts = df.sample(fraction=_SAMPLE_FRACTION, seed=0).groupBy(*key).count()
    return key_counts.agg(F.max("count") / F.sum("count")).first()[0] or 1.0


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 100 of the most frequent values of ``key``, estimated by scanning and sampling that column.

    The result only affects partitioning in :func:`salted_join`, whose output is the same for any list of
    keys. An omitted key has under 1% of the rows and is left to adaptive query execution (AQE) to split.
    """
    sample_df = df.select(key).sample(fraction=_SAMPLE_FRACTION, seed=0).dropna()
    return [row[key] for row in _get_most_frequent_keys(sample_df, [key]).collect()]


def build_hot_keys_df(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`find_hot_keys`, but return a lazy DataFrame and treat null as a regular key value."""
    return _get_most_frequent_keys(
        df.select(*key).sample(fraction=_SAMPLE_FRACTION, seed=0), key
    )


def _get_most_frequent_keys(probe: DataFrame, key: Sequence[str]) -> DataFrame:
    key_counts = probe.groupBy(*key).agg(count("*").alias("_copies"))
    frequent_keys = key_counts.filter(
        col("_copies") >= _MIN_HOT_ROWS * _SAMPLE_FRACTION
    )
    return (
        frequent_keys.orderBy(desc("_copies"), *key)
        .limit(_MAX_HOT_KEYS)
        .drop("_copies")
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str,
    *,
    row_id: str,
    hot: Sequence = (),
    tasks: int = 0,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to distribute them across tasks.

    Fact rows with a ``hot`` or null key are spread over all partitions by a hash of ``row_id``, which keeps
    task retries deterministic. Only dimension rows with hot keys are replicated for each salt. Both sides
    reach the join directly from a shuffle, so AQE can split any remaining skewed partitions.

    Set ``tasks`` above the session's shuffle partition count to avoid sort spills. Spark does not coalesce
    or split the resulting partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated dimension rows.")
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    num_salts = _SALTS_PER_PARTITION * max(num_partitions, tasks)
    is_hot = col(key).isin(list(hot))
    fact_salt = when(
        is_hot | col(key).isNull(), pmod(xxhash64(row_id), num_salts).cast("int")
    ).otherwise(0)
    dim_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    fact_df, dim_df = fact_df.withColumn("_salt", fact_salt), dim_df.withColumn(
        "_salt", dim_salts
    )
    if tasks > num_partitions:
        fact_df, dim_df = (
            df.repartition(tasks, key, "_salt") for df in (fact_df, dim_df)
        )
    return fact_df.join(dim_df, [key, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality. Join keys appear once in the result."""
    right_aliases = {column: f"_right_{column}" for column in on}
    join_conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
