"""Shared test helpers for building small inputs and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from lakeloom.sources.extract import SNAPSHOT_NAMES
from lakeloom.sources.schemas import INPUTS
from lakeloom.statements import statement

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string such as ``"id int, name string"``."""
    types = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        _build_arrow_table(types, [dict(zip(types, row, strict=True)) for row in rows])
    )


def make_input_df(
    spark: SparkSession, table: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_build_arrow_table(INPUTS[table].types, rows))


class InMemorySource:
    """A source backed by in-memory rows. Unspecified tables are empty."""

    def __init__(self, spark: SparkSession, **tables: Sequence[Mapping]):
        self.spark, self.tables = spark, tables

    def read(self, table: str) -> DataFrame:
        return make_input_df(self.spark, table, self.tables.get(table, []))


def table_path(extract_dir: str | Path, table: str) -> Path:
    return Path(extract_dir) / f"{SNAPSHOT_NAMES.get(table, table)}.parquet"


def land_file(extract_dir: str | Path, table: str, rows: Sequence[Mapping]) -> None:
    """Atomically add a Parquet file to an extract table, so a running stream never reads a partial file."""
    table_dir = table_path(extract_dir, table)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(INPUTS[table].types, rows), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_extract(
    extract_dir: str | Path, tables: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write an extract with the given rows and return its path. Unspecified tables are empty."""
    for table in INPUTS:
        land_file(extract_dir, table, tables.get(table, []))
    return str(extract_dir)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to verify that a job did not rewrite them."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_reference_sql(
    name: str, extract_dir: str | Path, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the named reference SQL on an extract in DuckDB. ``outer_query`` can query its output as ``result``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUTS:
            path = table_path(extract_dir, table)
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        conn.sql(statement(name)).create_view("result")
        return conn.sql(outer_query).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls last, optionally selecting only ``columns``."""
    if columns:
        result = result.select(list(columns))
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(
        map(tuple, result), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert not [
                (name, left, right)
                for left, right in pairs
                if not _values_match(left, right)
            ]


def assert_matches_sql(df: DataFrame, name: str, extract_dir: str | Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the output of the named reference SQL."""
    assert_same_table(df.toArrow(), run_reference_sql(name, extract_dir))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@contextmanager
def started(jobs: Mapping[object, Callable[[], object]]):
    """Run independent jobs concurrently and yield their futures. Small Spark jobs spend most of their time waiting."""
    pool = ThreadPoolExecutor(6)
    futures: dict[object, Future] = {
        name: pool.submit(job) for name, job in jobs.items()
    }
    try:
        yield futures
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_test_params(request, test: Callable) -> list[dict]:
    """Return the parameter sets selected for ``test`` in this pytest session."""
    return [
        item.callspec.params for item in request.session.items if item.function is test
    ]


def _build_arrow_table(types: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    assert all(set(row) <= set(types) for row in rows)
    columns = {}
    for name, data_type in types.items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected
