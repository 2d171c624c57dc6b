"""Tests for extracts, JDBC sources and scratch storage."""

from types import SimpleNamespace

import pytest

from lakeloom.errors import MissingInputError, StorageError
from lakeloom.sources.extract import Extract
from lakeloom.sources.jdbc import JdbcSource, RangePartitionSpec
from lakeloom.sources.scratch import materialize, new_scratch_path
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("access", [Extract.read, Extract.stream])
def test_incomplete_extract_reports_missing_file(spark, tmp_path, access):
    with pytest.raises(MissingInputError, match="bronze_tickets.parquet"):
        access(Extract(spark, str(tmp_path)), "support_tickets")


def test_large_jdbc_tables_use_range_partitioned_reads(spark):
    # The URL and password are dummy test values.
    source = JdbcSource(
        spark,
        "jdbc:postgresql://db.test.example/sales",
        splits={
            "orders": RangePartitionSpec("order_date", "2024-01-01", "2027-01-01", 64)
        },
        connection={"password": "not-a-secret"},
    )
    assert {
        "partitionColumn": "order_date",
        "numPartitions": "64",
    }.items() <= source.options("orders").items()
    assert "partitionColumn" not in source.options("products")
    assert "not-a-secret" not in repr(source)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_storage_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
