"""Default write settings for table files. Explicit session settings take precedence."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 48

_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()


def table_writer(df: DataFrame, table_format: str = "parquet") -> DataFrameWriter:
    """Return a writer for ``table_format``. Parquet defaults to Zstandard compression."""
    writer = df.write.format(table_format)
    if table_format != "parquet":
        return writer
    return writer.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so tasks keep one file open per partition instead of sorting and spilling.

    A task that exceeds the open file limit falls back to sorting its remaining rows. Spark only exposes this
    as a session setting, so it is reference-counted and unset when the last concurrent write finishes.
    """
    with _lock:
        owns_setting = (
            spark in _running_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
