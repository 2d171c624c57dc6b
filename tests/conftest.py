"""Shared fixtures for the Spark session and test extracts."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lakeloom.medallion.gold import TABLES as GOLD_TABLES
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics.model import MetricModel
from lakeloom.session import build_session
from lakeloom.sources.scratch import MaterializedSource
from tests.odd_rows import EDGE_CASE_ROWS
from tests.small_business import SMALL_BUSINESS
from tests.support import InMemorySource, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configuration for one test and restore it afterward."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def cluster_sized(set_conf) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _sample_extract_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample extract {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_extract() -> str:
    return _sample_extract_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return _sample_extract_path("sf0.01")


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def business(spark) -> InMemorySource:
    """Raw tables for the ``SMALL_BUSINESS`` dataset."""
    return InMemorySource(spark, **SMALL_BUSINESS)


@pytest.fixture(scope="session")
def stored_gold(spark, business) -> MaterializedSource:
    """Materialized Gold tables for the ``SMALL_BUSINESS`` dataset."""
    return MaterializedSource(spark, Medallion(business), GOLD_TABLES)


@pytest.fixture(scope="session")
def model(stored_gold) -> MetricModel:
    return MetricModel(stored_gold)
