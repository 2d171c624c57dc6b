"""Scratch folders on shared storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Sequence
from functools import cache, partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakeloom.concurrency import run_concurrently
from lakeloom.errors import StorageError
from lakeloom.sources import TableSource

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared folder."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise StorageError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        root = _create_local_temp_root()
    return f"{root.rstrip('/')}/lakeloom/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics,
    so it broadcasts the result only if it is actually small.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class MaterializedSource:
    """A source that materializes selected tables for jobs that read them multiple times."""

    def __init__(self, spark: SparkSession, source: TableSource, tables: Sequence[str]):
        materialized_dfs = run_concurrently(
            spark, [partial(materialize, source.read(table)) for table in tables]
        )
        self._copies = dict(zip(tables, materialized_dfs))

    def read(self, table: str) -> DataFrame:
        """Return the materialized copy of ``table``."""
        return self._copies[table]


@cache
def _create_local_temp_root() -> str:
    """Create a temporary folder for local-mode sessions. It is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="lakeloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).as_posix()}"
