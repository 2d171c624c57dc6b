"""Tests for ``KeyedTable`` upserts and compaction on plain Parquet."""

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, xxhash64

from lakeloom.errors import MissingInputError
from lakeloom.sources.keyed_table import CompactionPolicy, KeyedTable
from tests.support import get_file_mtimes, make_df, physical_plan, collect_sorted_rows


@pytest.fixture(params=[None, "coalesce(ascii(id), 0)"], ids=["plain", "partitioned"])
def new_table(request, spark, tmp_path):
    def create_table(**compaction_options) -> KeyedTable:
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["id"],
            CompactionPolicy(**compaction_options),
            request.param,
        )
        table.replace(
            make_df(spark, "id string, value int", [("a", 1), ("b", 2), (None, 3)])
        )
        return table

    return create_table


def upsert(table: KeyedTable, *rows: tuple):
    return table.upsert(
        make_df(table.spark, "id string, value int, _deleted boolean", rows)
    )


def test_read_returns_latest_record_per_key(new_table):
    table = new_table()
    upsert(table, ("a", 10, False), ("b", None, True), ("c", 30, False))
    upsert(table, ("a", None, False), (None, 40, False))
    assert table.read().columns == ["id", "value"]
    assert collect_sorted_rows(table.read()) == [("a", None), ("c", 30), (None, 40)]


def test_upsert_preserves_existing_files_and_reader_snapshots(new_table, tmp_path):
    table = new_table()
    snapshot_df = table.read()
    mtimes_before = get_file_mtimes(tmp_path)
    upsert(table, ("a", 10, False))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2), (None, 3)]


def test_read_ignores_uncommitted_writes(spark, new_table, tmp_path):
    table = new_table()
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        table.upsert(
            spark.range(1).select(
                lit("a").alias("id"), raise_error("executor lost").alias("value")
            )
        )
    # Simulate a failure during commit: the data files exist, but the _SUCCESS marker is missing.
    upsert(table, ("a", 10, False))
    max(tmp_path.rglob("_SUCCESS")).unlink()
    upsert(table, ("b", 20, False))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 20), (None, 3)]


@pytest.mark.parametrize(
    ("rule", "unused"),
    [
        ({"max_change_folders": 1}, ["0000000002-changes", "0000000003-changes"]),
        (
            {"min_changed_bytes": 0},
            ["0000000001-full", "0000000002-changes", "0000000003-changes"],
        ),
        ({}, []),
    ],
)
def test_compaction_preserves_rows_and_tombstones(new_table, rule, unused):
    table = new_table(**rule)
    upsert(table, ("a", 10, False), ("b", 20, False), (None, 40, False))
    upsert(table, ("b", None, True))
    table.compact_if_due()
    upsert(table, ("c", 30, False))
    assert collect_sorted_rows(table.read()) == [("a", 10), ("c", 30), (None, 40)]
    assert collect_sorted_rows(table.state().filter("_deleted"), "id") == [("b",)]
    assert [Path(folder).name for folder in table.unused_folders()] == unused


def test_history_includes_superseded_rows_for_requested_keys(spark, new_table):
    table = new_table()
    upsert(table, ("a", 10, False), ("c", 30, False))
    keys_df = make_df(spark, "id string", [("a",), ("a",), ("c",)])
    assert collect_sorted_rows(table.history_of(keys_df), "id", "value") == [
        ("a", 1),
        ("a", 10),
        ("c", 30),
    ]
    assert table.history_of(keys_df.limit(0)).isEmpty()


def test_joins_only_changed_partitions_and_preserves_original_partitioning(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    KeyedTable(spark, str(tmp_path), ["id"], partition="id % 3").replace(
        spark.range(9).withColumn("value", lit(0))
    )
    reopened = KeyedTable(spark, str(tmp_path), ["id"], partition="id % 2")
    reopened.upsert(spark.range(5, 6).withColumn("value", lit(1)))
    assert collect_sorted_rows(reopened.read(around=spark.range(2, 3))) == [
        (2, 0),
        (5, 1),
        (8, 0),
    ]
    assert collect_sorted_rows(reopened.read()) == [
        (key, int(key == 5)) for key in range(9)
    ]
    changed_filter, unchanged_filter = re.findall(
        r"-full.*?PartitionFilters: \[([^\]]*)", physical_plan(reopened.read())
    )
    assert changed_filter.endswith("= 2)") and unchanged_filter.endswith("IN (0,1)")


def test_compaction_rewrites_only_partitions_above_change_threshold(spark, tmp_path):
    def make_versioned_df(start: int, end: int, version: int):
        return spark.range(start, end).withColumns(
            {"version": lit(version), "value": xxhash64("id")}
        )

    table = KeyedTable(
        spark,
        str(tmp_path),
        ["id"],
        CompactionPolicy(min_changed_bytes=0),
        "id DIV 5000",
    )
    table.replace(make_versioned_df(0, 15_000, 0))
    table.upsert(make_versioned_df(12_000, 15_000, 1))
    table.upsert(make_versioned_df(9_999, 13_000, 2))
    table.compact_if_due()
    table.compact_if_due()
    assert [path.name for path in tmp_path.glob("_writes/*-partial/_part=*")] == [
        "_part=2"
    ]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "0000000002-changes"
    ]
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 9_999),
        (1, 2_000),
        (2, 3_001),
    ]
    assert table.history().count() == 15_001

    # A compaction that fails during commit leaves the table unchanged.
    next(tmp_path.glob("_writes/*-partial/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 9_999),
        (1, 2_000),
        (2, 3_001),
    ]


def test_partial_compaction_and_change_merging_limit_active_folder_count(
    spark, tmp_path
):
    rng, expected = random.Random(0), dict.fromkeys(range(-30, 30), 0)
    policy = CompactionPolicy(
        max_change_folders=2, max_changed_share=1.5, min_changed_bytes=0
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], policy, "id DIV 10")
    table.replace(make_df(spark, "id int, value int", expected.items()))
    for value in range(1, 11):
        batch = [
            (key, value, rng.random() < 0.3) for key in rng.sample(range(-30, 45, 5), 3)
        ]
        table.upsert(make_df(spark, "id int, value int, _deleted boolean", batch))
        table.compact_if_due()
        expected |= {key: None if deleted else value for key, _, deleted in batch}
        assert collect_sorted_rows(table.read()) == sorted(
            row for row in expected.items() if row[1] is not None
        )
        assert (
            len(list(tmp_path.glob("_writes/*"))) - len(table.unused_folders())
            <= 2 * policy.max_change_folders + 1
        )
    assert {"partial", "merged"} <= {
        path.name.split("-")[1] for path in tmp_path.glob("_writes/*")
    }


def test_detects_existing_keyed_table_and_loads_key_columns(spark, tmp_path):
    df = make_df(spark, "year int, month int, value int", [(2026, 1, 5)])
    df.write.parquet(str(tmp_path / "plain"))
    KeyedTable(spark, str(tmp_path / "keyed"), ["year", "month"]).replace(df)
    assert KeyedTable.found_at(spark, str(tmp_path / "keyed")).key == ["year", "month"]
    assert KeyedTable.found_at(spark, str(tmp_path / "plain")) is None


def test_upsert_fails_without_initial_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "missing"), ["id"])
    assert not table.exists()
    with pytest.raises(MissingInputError, match="Load its snapshot first"):
        upsert(table, ("a", 1, False))
