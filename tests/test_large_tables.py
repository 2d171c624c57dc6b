"""Large-table optimizations shuffle fewer rows and columns without changing the results."""

import re
from concurrent.futures import wait

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collate, lit

from lakeloom.assistant import answers
from lakeloom.medallion import gold
from lakeloom.operators.joins import null_safe_join
from lakeloom.operators.sieve import (
    split_by_bloom_filter,
    anti_join_keys,
    should_use_bloom_filter,
)
from lakeloom.registry import get_all_queries
from lakeloom.sources.keyed_table import KeyedTable
from tests import support
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture
def all_large(monkeypatch, cluster_sized) -> None:
    """Treat tables of any size as large."""
    monkeypatch.setattr("lakeloom.operators.sieve.MIN_SIFTED_BYTES", 0)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 10_100


@pytest.mark.parametrize("blocks", [1, 2**19])
def test_saturated_bloom_filter_does_not_change_anti_join_result(
    spark, all_large, monkeypatch, blocks
):
    monkeypatch.setattr("lakeloom.operators.sieve._BLOCKS", blocks)
    df = spark.range(900).selectExpr(
        "nullif(id % 300, 0) AS a", "nullif(string(id % 2), '0') AS b", "id"
    )
    keys_df = df.filter("id % 3 = 0").drop("id")
    expected_df = null_safe_join(df, keys_df, ["a", "b"], "left_anti")
    assert support.collect_sorted_rows(
        anti_join_keys(df, keys_df, ["a", "b"])
    ) == support.collect_sorted_rows(expected_df)


def test_bloom_filter_is_skipped_for_live_sources_and_hash_incompatible_keys(
    spark, all_large
):
    df = spark.range(9)
    assert should_use_bloom_filter(df, ["id"], df)
    assert not should_use_bloom_filter(df, ["id"], df.selectExpr("int(id) AS id"))
    assert not should_use_bloom_filter(
        df.select(collate(col("id").cast("string"), "UTF8_LCASE").alias("id")), ["id"]
    )
    assert not should_use_bloom_filter(
        spark.sparkContext.parallelize([(1,)]).toDF("id int"), ["id"]
    )


def test_keyed_table_does_not_shuffle_unchanged_rows(spark, all_large, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(50).withColumn("value", lit(0)))
    table.upsert(spark.range(5).withColumn("value", lit(1)))
    plan = support.physical_plan(table.read())
    assert plan.index("FileScan") < plan.index("Exchange")
    assert support.collect_sorted_rows(table.read()) == [
        (row_id, int(row_id < 5)) for row_id in range(50)
    ]
    assert support.collect_sorted_rows(
        table.history_of(spark.range(4, 6)), "id", "value"
    ) == [(4, 0), (4, 1), (5, 0)]


def test_customer_names_and_measures_are_pruned_before_ranking(
    spark, monkeypatch, tmp_path
):
    # The question is synthetic test data.
    question = {
        "question_id": 1,
        "question": "What were the top 5 customers by lifetime sales?",
    }
    questions = [
        {**question, "user_principal_name": row["user_principal_name"]}
        for row in EDGE_CASE_ROWS["role_members"]
    ]
    extract = support.write_extract(
        tmp_path, {**EDGE_CASE_ROWS, "user_questions": questions}
    )
    columns_by_group = {}
    original_rank = answers.rank_per_group

    def rank_spy(df, group, order_by):
        columns_by_group[group] = df.columns
        return original_rank(df, group, order_by)

    monkeypatch.setattr(answers, "rank_per_group", rank_spy)
    assert (
        not get_all_queries()["ask_free_text"](spark, extract)
        .dropna(subset="customer_name")
        .isEmpty()
    )
    assert columns_by_group["match"] == [
        "match",
        "descending",
        "rank_value",
        "dimension_value",
        "top",
    ]


DEDUPLICATING_QUERIES = [
    "silver_orders",
    "stream_silver_orders",
    "derive_sales_amount",
    "order_summary",
    "entity_product_native",
    "approx_active_customers_drilldown",
    "approx_lifetime_sales_percentiles",
    "ask_top_customers",
]
