"""Deterministic deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from lakeloom.operators.counting import find_duplicate_keys
from lakeloom.operators.ranking import RANK, top_n_per_group
from lakeloom.operators.sieve import split_by_bloom_filter, should_use_bloom_filter


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. Null is treated as a regular key value."""
    return top_n_per_group(df, key, order, 1).drop(RANK)


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, sorting by the other columns from left to right in ascending order.

    Landed rows have no version or timestamp that identifies the latest record. A total order at least
    makes the result independent of file order, partitioning and task retries.

    For large tables, duplicate keys are found first so that only potential duplicates are sorted and shuffled.
    """
    order = ascending_nulls_last([column for column in df.columns if column != key])
    if not should_use_bloom_filter(df, [key]):
        return first_per_key(df, [key], order)
    candidate_df, unique_df = split_by_bloom_filter(
        df, find_duplicate_keys(df, key), [key]
    )
    return unique_df.unionByName(first_per_key(candidate_df, [key], order))
