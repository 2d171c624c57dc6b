"""Tests for the deduplication, join, ranking and union operators."""

import random

import pytest
from pyspark.sql.functions import asc, col, desc, desc_nulls_last, when

from lakeloom.operators.combine import full_outer_join_all, union_with_label
from lakeloom.operators.dedup import deduplicate_by_key
from lakeloom.operators.joins import (
    broadcast_if_small,
    dimension_join,
    fits_broadcast,
    find_hot_keys,
    null_safe_join,
    salted_join,
)
from lakeloom.operators.ranking import (
    rank_per_group,
    rank_with_ties,
    top,
    top_n_per_group,
)
from lakeloom.sources.scratch import materialize
from tests.support import (
    make_df,
    max_partition_fraction,
    physical_plan,
    collect_sorted_rows,
)


def test_deduplication_keeps_minimum_row_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = [None, "", "B", "a", "\uffee", "𠮷"]
    numbers = [None, -1, 9, 10]
    rows = [
        (rng.choice([None, *range(60)]), rng.choice(texts), rng.choice(numbers))
        for _ in range(200)
    ]
    min_row_by_key = {}
    for row in collect_sorted_rows(rows):
        min_row_by_key.setdefault(row[0], row)
    for num_partitions in (1, 5):
        df = make_df(spark, "id int, text string, number int", rows).repartition(
            num_partitions
        )
        assert collect_sorted_rows(deduplicate_by_key(df, "id")) == list(
            min_row_by_key.values()
        )


def test_deduplication_partially_aggregates_before_shuffle(spark):
    plan = physical_plan(
        deduplicate_by_key(
            make_df(spark, "id int, text string", [(1, "a"), (1, "a")]), "id"
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster_sized, how):
    keys = ["hot"] * 40 + ["hot and unknown"] * 10 + ["cold", "unknown", None, None]
    fact_df = make_df(spark, "id int, key string", enumerate(keys))
    dim_df = make_df(
        spark,
        "key string, label string",
        [("hot", "h"), ("cold", "c"), ("unused", "u"), (None, "n")],
    )
    salted_df = salted_join(
        fact_df,
        dim_df,
        "key",
        how,
        row_id="id",
        hot=["hot", "hot and unknown", "unused"],
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_salted_join_rejects_right_join(spark):
    df = make_df(spark, "id int, key string", [])
    with pytest.raises(ValueError, match="right"):
        salted_join(df, df, "key", "right", row_id="id")


@pytest.fixture
def skewed_facts(spark):
    """Build a fact table where a third of the rows share one hot key and another third have a null key."""
    bucket = col("id") % 3
    return spark.range(90_000).withColumn(
        "key", when(bucket == 0, 0).when(bucket == 1, col("id"))
    )


def test_finds_hot_keys(skewed_facts):
    assert find_hot_keys(skewed_facts, "key") == [0]


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, cluster_sized, skewed_facts
):
    dim_df = spark.range(90_000).selectExpr("id AS key", "-id AS label")
    assert max_partition_fraction(skewed_facts.join(dim_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(
            dimension_join(skewed_facts, dim_df, "key", "left", row_id="id")
        )
        < 1 / 5
    )


def test_small_dimension_join_does_not_shuffle_facts(spark, skewed_facts):
    dim_df = spark.range(10).selectExpr("id AS key", "-id AS label")
    assert "hashpartitioning" not in physical_plan(
        dimension_join(skewed_facts, dim_df, "key", "left", row_id="id")
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, cluster_sized):
    fact_df = spark.range(100)
    lookup_df = materialize(spark.range(1000))
    assert "BroadcastHashJoin" in physical_plan(
        fact_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "BroadcastHashJoin" not in physical_plan(
        fact_df.join(broadcast_if_small(lookup_df, limit=100), "id")
    )


def test_dataframe_of_unknown_size_is_not_broadcast(spark):
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id int"))


def test_small_dimension_stays_broadcastable_after_lookup_join(spark):
    dim_df = materialize(spark.range(100_000)).join(
        materialize(spark.range(1000)), "id", "left"
    )
    assert fits_broadcast(dim_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(
        spark, "a string, b int, x int", [(None, 1, 10), ("", 1, 20), (None, None, 30)]
    )
    right_df = make_df(spark, "a string, b int, y int", [(None, 1, 11), (None, 0, 33)])
    joined_df = null_safe_join(left_df, right_df, ["a", "b"], "left")
    assert collect_sorted_rows(joined_df) == [
        ("", 1, 20, None),
        (None, 1, 10, 11),
        (None, None, 30, None),
    ]


@pytest.fixture
def scores(spark):
    rows = [
        ("a", "x", 5),
        ("b", "x", 9),
        ("c", "x", 5),
        ("d", None, 1),
        ("e", None, None),
    ]
    return make_df(spark, "name string, team string, score int", rows)


def test_top_rows_are_numbered_without_gaps(scores):
    order_by = [desc_nulls_last("score"), asc("name")]
    assert collect_sorted_rows(top(scores, order_by, 3), "rank_no", "name") == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]
    top_per_team_df = top_n_per_group(scores, ["team"], order_by, 2)
    assert collect_sorted_rows(top_per_team_df, "name", "rank_no") == [
        ("a", 2),
        ("b", 1),
        ("d", 1),
        ("e", 2),
    ]


def test_ties_share_a_rank_and_leave_a_gap(scores):
    ranked_df = rank_with_ties(scores, col("score"), descending=True)
    assert collect_sorted_rows(ranked_df, "rank_no", "name") == [
        (1, "b"),
        (2, "a"),
        (2, "c"),
        (4, "d"),
        (5, "e"),
    ]


def test_full_outer_join_and_labelled_union_combine_dataframes(spark):
    left_df = make_df(spark, "key string, x int", [("a", 1), (None, 2)])
    right_df = make_df(spark, "key string, y int", [("b", 3), (None, 4)])
    assert collect_sorted_rows(full_outer_join_all([left_df, right_df], ["key"])) == [
        ("a", 1, None),
        ("b", None, 3),
        (None, 2, 4),
    ]
    assert collect_sorted_rows(
        union_with_label("side", {"l": left_df, "r": right_df}).dropna(subset="key")
    ) == [
        ("l", "a", 1, None),
        ("r", "b", None, 3),
    ]


def test_large_group_is_ranked_in_order_across_partitions(spark, cluster_sized):
    df = spark.range(20_000).selectExpr(
        "if(id < 19990, 'large', 'small') AS name", "id"
    )
    ranked_df = rank_per_group(df, "name", [desc("id")])
    assert (
        ranked_df.filter("rank_no = if(name = 'large', 19990, 20000) - id").count()
        == 20_000
    )
    assert max_partition_fraction(ranked_df) < 0.5
