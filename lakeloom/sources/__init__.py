"""Table sources and sinks."""

from typing import Protocol

from pyspark.sql import DataFrame


class TableSource(Protocol):
    """Interface for reading tables by name from an extract, database, layer or secured layer."""

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""
