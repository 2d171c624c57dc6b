"""Utilities for running this package's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources import files
from lakeloom.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2 * 2**20
_SHIPPED_APP_IDS: set[str] = set()
_SHIP_LOCK = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to slices of about 2 MB, limiting how much a task converts to Python objects at once."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_slice_batches(batches)), schema)


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it was loaded from a ``--py-files`` archive that executors already have.
        if sc.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.qualify_path(spark, f"{new_scratch_path(spark, 'library')}.zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _SHIPPED_APP_IDS.add(sc.applicationId)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)
