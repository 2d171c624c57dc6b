"""Helpers for listings and small metadata files on any Hadoop-compatible file system. Not used for table data."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_schema"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small binary file, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Save a table's schema in its folder. This avoids a schema inference job and works without data files."""
    write_text(spark, f"{folder}/{_SCHEMA_FILE}", schema.json())


def read_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema saved by :func:`write_schema`, if any."""
    path = f"{folder}/{_SCHEMA_FILE}"
    return (
        StructType.fromJson(json.loads(read_text(spark, path)))
        if exists(spark, path)
        else None
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # PySpark has no file system API, so call Hadoop's through the session's JVM.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
