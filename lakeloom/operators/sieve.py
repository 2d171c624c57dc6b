"""Bloom filters for prefiltering a large table against a large key set without shuffling the table.

The keys are aggregated into a Bloom filter of bounded size, which is broadcast. It has no false negatives and a
few false positives. Callers verify the candidates exactly, so a saturated filter affects only performance.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from lakeloom.operators.joins import fits_broadcast, get_input_bytes, null_safe_join

# Up to this size on disk, shuffling a table is faster than building a Bloom filter.
MIN_SIFTED_BYTES = 10 * 2**20

# Each key sets one bit in each word of one block. The 16 MB filter has a 2% false positive rate at 15 million keys.
_BLOCKS = 2**19
_BLOOM_WORD_COLUMNS = [f"_word_{index}" for index in range(4)]


def should_use_bloom_filter(
    df: DataFrame, on: Sequence[str], keys_df: DataFrame | None = None
) -> bool:
    """Check whether ``df`` is large and ``keys_df``, if given, is too large to broadcast. Triggers no Spark job.

    Returns False for sources of unknown size, such as a live database, which may change between reads.
    Also returns False if equal keys could hash differently, as with collated strings or mismatched types.
    """
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    if not MIN_SIFTED_BYTES < get_input_bytes(df) < unknown_size:
        return False
    key_types = df.select(*on).dtypes
    if any("collate" in data_type for _, data_type in key_types):
        return False
    return keys_df is None or (
        keys_df.select(*on).dtypes == key_types and not fits_broadcast(keys_df)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not. Matching is null-safe.

    Rows with the same key end up in the same output. Each output rescans ``df``, so it must be deterministic.
    """
    key_hash = xxhash64(*on)
    block_id = pmod(key_hash, _BLOCKS)
    masks = {
        word: _bit_mask(key_hash, index)
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    blocks = keys_df.groupBy(block_id.alias("_block")).agg(
        *[bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    joined_df = df.join(broadcast(blocks), block_id == col("_block"), "left")
    may_match = reduce(
        and_,
        [coalesce(word, lit(0)).bitwiseAND(mask) != 0 for word, mask in masks.items()],
    )
    return joined_df.filter(may_match).drop(
        "_block", *_BLOOM_WORD_COLUMNS
    ), joined_df.filter(~may_match).drop("_block", *_BLOOM_WORD_COLUMNS)


def candidates(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows that match ``keys_df``, plus all rows for any false positive keys."""
    return split_by_bloom_filter(df, keys_df, on)[0]


def anti_join_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe anti join. For large tables, only the Bloom filter candidates are shuffled."""
    if not should_use_bloom_filter(df, on, keys_df):
        return null_safe_join(df, keys_df, on, "left_anti")
    candidate_df, unmatched_df = split_by_bloom_filter(df, keys_df, on)
    # Use an outer join because Spark would push an anti join down below the Bloom filter.
    joined_df = null_safe_join(
        candidate_df, keys_df.select(*on, lit(True).alias("_matched")), on, "left"
    )
    return unmatched_df.unionByName(
        joined_df.filter(col("_matched").isNull()).drop("_matched")
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    """Return a single-bit mask, selected by six hash bits not used for the block ID or any other word."""
    bit_position = (
        shiftrightunsigned(key_hash, 58 - 6 * word_index).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
