"""Corpus table access and shared helpers that keep operators' resource usage bounded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, struct, unhex

from lakeloom.operators.joins import (
    LOOKUP_BROADCAST_BYTES,
    find_hot_keys,
    get_input_bytes,
    salted_join,
)
from lakeloom.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` from a corpus."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_digest() -> Column:
    """Return a ``digest`` column with the 32-byte SHA-256 hash of the UTF-8 encoded ``text``."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(document_id(), text_or_empty().alias("text"))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions. Unpack them with ``select("row.*")``."""
    return struct("*").alias("row")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to the shared directory and reading it back.

    A materialized table no longer depends on its upstream shuffles, so eager shuffle file cleanup is enabled.
    Otherwise, shuffle files from every step would accumulate on executor disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def skew_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join with salting on the hot keys of ``df``. Pass ``probe`` to detect them in a table that is cheaper to scan."""
    return salted_join(
        df,
        other,
        key,
        how,
        row_id=row_id,
        hot=find_hot_keys(df if probe is None else probe, key),
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, row_id: str
) -> DataFrame:
    """Join a materialized, usually small lookup table: broadcast it up to 10 MB on disk, otherwise use a salted join."""
    if get_input_bytes(lookup) <= LOOKUP_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)
    return skew_join(df, lookup, key, how, row_id=row_id)
