"""Base class for streaming jobs.

Arbitrarily late data is accepted, so there are no watermarks and a state store would grow without bound.
State is persisted in keyed tables on shared storage instead. Spark's checkpoint tracks the files in each
micro-batch and applying a batch is idempotent, which gives exactly-once results across restarts and failures.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeloom.sources.extract import Extract
from lakeloom.sources.keyed_table import CompactionPolicy, KeyedTable, id_bucket_expr


class LiveTable(ABC):
    """Streams ``source`` into a keyed ``table``, stored under ``folder`` with its helper tables and checkpoint."""

    key: ClassVar[Sequence[str]]
    # Whether micro-batches look up existing rows by ID. If so, the table is partitioned by ID.
    looks_up_ids: ClassVar[bool] = False

    def __init__(
        self, source: Extract, folder: str, compaction: CompactionPolicy | None = None
    ):
        self.spark = source.spark
        self.source = source
        self.folder = folder
        self.compaction = compaction or CompactionPolicy()
        self.table = (self._table_by_id if self.looks_up_ids else self._keyed_table)(
            "table", self.key
        )

    @abstractmethod
    def load(self) -> None:
        """Write any initial state that does not exist yet."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the stored state. A failed batch must be retried before any later batch."""

    def follow(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no trigger interval (e.g. ``"30 seconds"``), it stops once caught up."""
        self.load()
        writer = self.changes().writeStream.foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        self.follow().awaitTermination()
        return self.table.read()

    def _keyed_table(
        self, name: str, key: Sequence[str], partition_expr: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", key, self.compaction, partition_expr
        )

    def _table_by_id(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a keyed table bucketed by the first key column."""
        return self._keyed_table(name, key, id_bucket_expr(self.spark, key[0]))
