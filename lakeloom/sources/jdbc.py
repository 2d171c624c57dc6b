"""Parallel JDBC reads from a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RangePartitionSpec:
    """Range partitioning for a JDBC read on a numeric, date or timestamp column.

    The bounds only determine the partition stride. Rows with out-of-range or null values are still read.
    """

    column: str
    lower: str
    upper: str
    partitions: int


@dataclass(frozen=True)
class JdbcSource:
    """A read-only source database. Add large tables to ``splits``; otherwise each is read over a single connection."""

    spark: SparkSession
    url: str = field(repr=False)
    splits: Mapping[str, RangePartitionSpec] = field(default_factory=dict)
    connection: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_fetch: int = 10_000

    def options(self, table: str) -> dict[str, str]:
        """Build the Spark JDBC reader options for a table."""
        options = {
            **self.connection,
            "url": self.url,
            "dbtable": table,
            "fetchsize": str(self.rows_per_fetch),
        }
        if partition_spec := self.splits.get(table):
            options.update(
                partitionColumn=partition_spec.column,
                lowerBound=partition_spec.lower,
                upperBound=partition_spec.upper,
                numPartitions=str(partition_spec.partitions),
            )
        return options

    def read(self, table: str) -> DataFrame:
        """Read a table. Filters, such as a high-water mark, are pushed down to the database."""
        return self.spark.read.format("jdbc").options(**self.options(table)).load()
