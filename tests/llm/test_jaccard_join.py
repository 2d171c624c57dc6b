"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm import jaccard_join, queries
from lakeloom.llm.components import connected_components
from lakeloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard,
    hamming_lower_bound,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from lakeloom.llm.shingles import hash_shingles
from tests.llm.corpora import (
    documents,
    run_duckdb_query,
    apply_random_edits,
    prose,
    split_words,
)
from tests.support import assert_same_table, make_df, collect_sorted_rows


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def all_links(
    rows: list[tuple], size: int, threshold: float
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by indices into ``rows``."""
    shingle_sets = [shingles(text, size) for _, text in rows]
    overlaps = {
        (i, j): len(shingle_sets[i] & shingle_sets[j])
        for i, j in combinations(range(len(rows)), 2)
    }
    similarities = {
        (i, j): Fraction(n, len(shingle_sets[i]) + len(shingle_sets[j]) - n)
        for (i, j), n in overlaps.items()
        if n
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def find_connected_components(
    rows: list[tuple], size: int, threshold: float
) -> list[frozenset[int]]:
    """Return each row's connected component as a set of indices into ``rows``."""
    groups = [frozenset([index]) for index in range(len(rows))]
    for i, j in all_links(rows, size, threshold):
        for member in (merged := groups[i] | groups[j]):
            groups[member] = merged
    return groups


def min_id_in_group(rows: list[tuple], group: frozenset[int]) -> int | None:
    return min((rows[i][0] for i in group if rows[i][0] is not None), default=None)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicates above and below each threshold, a sliding-window chain, tiny-vocabulary texts and edge cases."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(prose(base, 30 + 40 * base), (base, n), n % 7)
        for base in range(4)
        for n in range(35)
    ]
    texts += [
        " ".join(prose("chain", 200).split()[start : start + 60])
        for start in range(0, 120, 2)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(100)]
    long_text = prose("long", 60_000)
    texts += [
        None,
        "",
        " \n",
        " \n",
        "One",
        "one ",
        "É a",
        "é A",
        "x\x0by\x0cz",
        "x y\xa0z",
        long_text,
        apply_random_edits(long_text, 0, 9),
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


ROWS = make_near_duplicate_corpus()
EDGE_CASE_ID_ROWS = [
    ROWS[0],
    ROWS[0],
    (ROWS[0][0], prose("reused id")),
    (None, ROWS[40][1]),
    (None, prose("no id")),
]


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_groups_match_brute_force(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard_join, "_CELL_ROWS", 2)
    monkeypatch.setattr(jaccard_join, "_CROWD_ROWS", 2)
    rows = ROWS + EDGE_CASE_ID_ROWS
    groups = find_connected_components(rows, size, threshold)
    expected = [
        (doc_id, len(shingles(text, size)), min_id_in_group(rows, group))
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), size, threshold)
    ) == collect_sorted_rows(expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, cluster_sized):
    pairs_df, membership_df = find_similar_pairs(documents(spark, ROWS), 3, 0.7)
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(ROWS, key=lambda row: -row[0])
    }
    distinct_rows = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    expected = [
        (distinct_rows[i][0], distinct_rows[j][0], similarity)
        for (i, j), similarity in all_links(distinct_rows, 3, 0.7).items()
    ]
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(expected)
    assert collect_sorted_rows(membership_df) == collect_sorted_rows(
        (doc_id, min_id_by_text[text or ""]) for doc_id, text in ROWS
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = ROWS + EDGE_CASE_ID_ROWS
    groups = set(find_connected_components(rows, 5, 0.8))
    expected = [
        next(rows[i] for i in group if rows[i][0] == min_id_in_group(rows, group))
        for group in groups
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_sorted_rows(documents(spark, expected))


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._PrefixJoin._verify

    def verify_spy(join, pairs):
        verified_pairs.extend(collect_sorted_rows(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_verify", verify_spy)
    # Copies with up to two edits always match. The rest share prefix shingles with the group but may miss the threshold.
    rows = [
        (doc_id, apply_random_edits(prose("hot", 150), doc_id, doc_id % 8))
        for doc_id in range(8000)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert set(
        collect_sorted_rows(groups_df.filter("doc_id % 8 < 3"), "component_id")
    ) == {(0,)}
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_blank_texts_have_no_near_duplicates(spark, rows):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


@given(
    st.sets(st.integers(0, 25), min_size=1),
    st.sets(st.integers(0, 25), min_size=1),
    st.integers(1, 10),
)
def test_suffix_filter_has_no_false_negatives(left, right, threshold_tenths):
    arrays = (np.array(sorted(left)), np.array(sorted(right)))
    similarity = Fraction(len(left & right), len(left | right))
    assert hamming_lower_bound(*arrays, 3) <= len(left ^ right)
    actual = jaccard(*arrays, len(left) + len(right), Fraction(threshold_tenths, 10))
    assert actual == (
        float(similarity) if similarity >= Fraction(threshold_tenths, 10) else None
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x0b\x1c", max_size=25), min_size=1), st.integers(1, 6))
def test_shingles_never_span_two_texts(texts, size):
    text_indices, hashes = hash_shingles(pa.array(texts), size)
    assert np.bincount(text_indices, minlength=len(texts)).tolist() == [
        len(shingles(text, size)) for text in texts
    ]
    assert len(set(hashes)) == len(
        set().union(*[shingles(text, size) for text in texts])
    )


def test_connected_components_of_shuffled_chain_cycle_and_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (70, 71), (71, 72), (72, 70), (71, 70), (80, 80)]
    edges += [(99, n) for n in range(90, 99)]
    expected = [
        *[(n, 0) for n in range(1, 60)],
        (71, 70),
        (72, 70),
        *[(n, 90) for n in range(91, 100)],
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_query_matches_reference_sql(spark, small_extract):
    expected = run_duckdb_query(queries.JACCARD_GROUPS_SQL, small_extract)
    assert_same_table(queries.jaccard_groups(spark, small_extract).toArrow(), expected)
