"""Skew-resistant exact deduplication that never sends a large duplicate group to a single task.

Misra-Gries summaries find every digest that may account for more than 2 / counters of the rows. An exact
count verifies these heavy hitters and selects the row to keep for each. The results are broadcast, so their
duplicates are resolved map-side. Only the remaining digests are shuffled, and none of them has more rows
than an average task.

Texts of any length are compared in full, without normalization; null equals the empty string. Among duplicates,
the row with the largest ``doc_id`` is kept. Null ids rank lowest, and exactly one row is kept in a tie.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lower,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from lakeloom.llm.corpus import document_id, store, text_digest, row_struct
from lakeloom.llm.workers import Batches, map_batches
from lakeloom.operators.joins import get_shuffle_partitions

_MIN_COUNTERS = 2048


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Other columns are ignored, and empty input produces an empty result.
    """
    # The row number breaks ties between duplicate rows. Materializing it keeps it stable across task retries.
    df = store(
        docs.select(
            document_id(), text_digest(), monotonically_increasing_id().alias("row_no")
        )
    )
    heavy_hitters = broadcast(
        find_heavy_hitters(df, counters, order=("doc_id", "row_no"))
    )
    digest_window = Window.partitionBy("digest")
    frequent_df = df.join(heavy_hitters, "digest")
    remaining_df = df.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max(struct("doc_id", "row_no")).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(remaining_df).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("winner.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate documents by exact text, preserving all columns."""
    df = docs.select(row_struct(), document_id(), text_digest())
    heavy_hitters = find_heavy_hitters(store(df.drop("row")), counters)
    return deduplicate_by_key(
        drop_heavy_hitter_duplicates(df, heavy_hitters), "digest"
    ).select("row.*")


def find_heavy_hitters(
    df: DataFrame, counters: int | None = None, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each frequent ``digest`` with its exact ``group_size`` and ``winner``, the maximum struct of ``order``.

    ``df`` should be materialized. The result has fewer rows than ``counters``, which defaults to two per
    shuffle partition, with a minimum of 2,048.
    """
    counters = counters or max(
        _MIN_COUNTERS, 2 * get_shuffle_partitions(df.sparkSession)
    )
    error_bound = df.count() / counters

    def summarize_partition(batches: Batches) -> Batches:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        )
        digests = pa.array(summary.keys(), pa.binary())
        weights = pa.array(summary.values(), pa.int64())
        yield pa.record_batch({"digest": digests, "weight": weights})

    # The merged summaries undercount by less than the error bound. Fewer than ``counters`` digests can exceed it.
    summaries = map_batches(
        df.select("digest"), summarize_partition, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.filter(col("weight") > error_bound).select("digest")
    candidate_groups = df.join(broadcast(candidates), "digest").groupBy("digest")
    group_stats = candidate_groups.agg(
        F.count("*").alias("group_size"), F.max(struct(*order)).alias("winner")
    )
    return store(group_stats.filter(col("group_size") > max(2 * error_bound, 1)))


def misra_gries(batches: Iterable[Iterable[bytes]], counters: int) -> Counter:
    """Estimate counts for up to ``counters`` values, undercounting each by at most 1 / (counters + 1) of the input size."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            threshold = nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    value: count - threshold
                    for value, count in summary.items()
                    if count > threshold
                }
            )
    return summary


def drop_heavy_hitter_duplicates(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Drop heavy-hitter rows whose ``doc_id`` was not selected by :func:`find_heavy_hitters`, without a shuffle."""
    keep_ids = heavy_hitters.select(
        col("digest").alias("frequent"), col("winner.doc_id").alias("keep_id")
    )
    is_duplicate = (col("digest") == col("frequent")) & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )
    return df.join(broadcast(keep_ids), is_duplicate, "left_anti")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the ``row`` with the largest ``doc_id`` per key, breaking ties by a hash of its fields other than ``text``.

    Spark also applies the limit within each task before the shuffle, so duplicate rows do not cause skew.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc_nulls_last("doc_id"), xxhash64(tiebreaker))
    )
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")
