"""Parquet exports of the source systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import MissingInputError
from lakeloom.sources import files
from lakeloom.sources.schemas import INPUTS

# File names of the snapshot tables. Feeds, security tables and the catalog use their table names.
SNAPSHOT_NAMES = {
    "regions": "bronze_regions",
    "products": "bronze_products",
    "customers": "bronze_customers",
    "orders": "bronze_orders",
    "support_tickets": "bronze_tickets",
}


@dataclass(frozen=True)
class Extract:
    """A read-only folder with one ``NAME.parquet`` file or folder per table.

    Tables are read with their declared schemas, which avoids a schema inference job per table. With
    ``stored_types``, the types are inferred from the files instead, for example dates rather than date strings.
    """

    spark: SparkSession
    folder: str
    stored_types: bool = False
    files_per_batch: int = 10_000

    def path(self, table: str) -> str:
        """Return the path to the table's file or folder."""
        return f"{self.folder}/{self._file_name(table)}"

    def read(self, table: str) -> DataFrame:
        """Read all of the table's current files as a batch DataFrame."""
        self._require(table)
        reader = (
            self.spark.read
            if self.stored_types
            else self.spark.read.schema(INPUTS[table].ddl)
        )
        return reader.parquet(self.path(table))

    def no_rows(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        return self.spark.createDataFrame([], INPUTS[table].ddl).filter("false")

    def stream(self, table: str) -> DataFrame:
        """Stream the table's files, oldest first, including files that arrive later."""
        self._require(table)
        # By default Spark ignores files over a week older than the newest. Raise the limit to accept all late files.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(INPUTS[table].ddl).options(**options)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{self._file_name(table)}}}")

    def _file_name(self, table: str) -> str:
        return f"{SNAPSHOT_NAMES.get(table, table)}.parquet"

    def _require(self, table: str) -> None:
        if not files.exists(self.spark, self.path(table)):
            raise MissingInputError(
                f"The extract in {self.folder} has no {table}. Export the table as {self._file_name(table)}."
            )
