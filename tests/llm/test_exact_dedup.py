"""Tests for exact deduplication, using a group-by on text as the reference."""

from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeloom.llm import queries
from lakeloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpora import documents, run_duckdb_query
from tests.support import assert_same_table, max_partition_fraction, collect_sorted_rows

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(doc_id, "frequent") for doc_id in range(100, 160)],
    *[
        (159, "frequent"),
        (1, "twice"),
        (1, "twice"),
        (2, "Twice"),
        (2, "twice "),
        (3, None),
        (4, ""),
        (5, "é😀"),
    ],
    *[
        (None, "é😀"),
        (None, "no id"),
        (None, "no id"),
        (6, LONG_TEXT),
        (7, LONG_TEXT),
        (8, LONG_TEXT + "!"),
    ],
]
EXPECTED_KEEP_IDS = {
    "frequent": 159,
    "twice": 1,
    "Twice": 2,
    "twice ": 2,
    "": 4,
    "é😀": 5,
    "no id": None,
    LONG_TEXT: 7,
    LONG_TEXT + "!": 8,
}


@pytest.mark.parametrize("counters", [1, 4, None])
def test_assigns_duplicate_groups_regardless_of_heavy_hitter_threshold(spark, counters):
    result = find_exact_duplicates(documents(spark, ROWS), counters).toArrow()
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected = [
        (
            doc_id,
            EXPECTED_KEEP_IDS[text or ""],
            group_sizes[text or ""],
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(
        result, "doc_id", "keep_id", "group_size", "text_sha256"
    ) == collect_sorted_rows(expected)
    assert Counter(result.filter(result["kept"])["doc_id"].to_pylist()) == Counter(
        EXPECTED_KEEP_IDS.values()
    )


@pytest.mark.parametrize("counters", [1, 4, None])
def test_keeps_one_full_row_per_distinct_text(spark, counters):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, [(doc_id, text) for text, doc_id in EXPECTED_KEEP_IDS.items()])
    )


def test_hot_key_does_not_cause_partition_skew(spark, cluster_sized):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert max_partition_fraction(find_exact_duplicates(docs_df, counters=8)) < 0.15


def test_heavy_hitters_are_exactly_the_digests_above_threshold(spark):
    digest_expr = "CASE WHEN id < 210 THEN 'above' WHEN id % 4 = 0 THEN 'below' ELSE string(id) END"
    digests_df = spark.range(0, 1000, 1, 7).selectExpr(
        "id AS doc_id", f"binary({digest_expr}) AS digest"
    )
    assert collect_sorted_rows(find_heavy_hitters(digests_df, counters=10)) == [
        (b"above", 210, {"doc_id": 209})
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


@given(
    st.lists(st.lists(st.integers(0, 12).map(lambda n: bytes([min(n, 8)])))),
    st.integers(1, 5),
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    summary = misra_gries(batches, counters)
    exact_counts = Counter(value for batch in batches for value in batch)
    assert len(summary) <= counters
    assert all(
        0 <= count - summary[value] <= exact_counts.total() / (counters + 1)
        for value, count in exact_counts.items()
    )


def test_exact_dedup_query_matches_reference_sql(spark, medium_extract):
    expected = run_duckdb_query(queries.EXACT_DEDUP_SQL, medium_extract)
    assert_same_table(queries.exact_dedup(spark, medium_extract).toArrow(), expected)
