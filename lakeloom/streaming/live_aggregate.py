"""Streaming aggregates that remain exact when input rows are updated or deleted.

A distinct count or a maximum date cannot be maintained from deltas alone. The job therefore stores
only the input columns it needs and uses them to recompute the keys affected by each batch.
"""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from lakeloom.ingest.versions import VERSION
from lakeloom.operators.dedup import first_per_key
from lakeloom.operators.joins import null_safe_join
from lakeloom.sources.keyed_table import DELETED, KeyedTable
from lakeloom.sources.scratch import materialize
from lakeloom.streaming.live_table import LiveTable


@dataclass(frozen=True)
class DualPartitionedStore:
    """Input rows whose grouping key can change, stored under two partitioning schemes.

    ``by_id`` is partitioned by ID. It resolves each row's latest version and tracks its previous groups.
    ``by_group`` includes the group in its key and is partitioned by it, so a group's rows are co-located.
    """

    by_id: KeyedTable
    by_group: KeyedTable

    def load_groups(self) -> None:
        """Initialize ``by_group``, if it does not exist yet, from the snapshot in ``by_id``."""
        if not self.by_group.exists():
            self.by_group.replace(self.by_id.read())

    def regroup(self, ids: DataFrame) -> DataFrame:
        """Move rows merged into ``by_id`` to their new groups and return all their non-tombstone versions.

        A tombstone is written to every other group a row previously belonged to. This operation is idempotent.
        """
        versions = materialize(self.by_id.history_of(ids))
        is_latest = col(VERSION).eqNullSafe(
            F.max(VERSION).over(Window.partitionBy(*self.by_id.key))
        )
        flagged_versions = versions.withColumn(DELETED, col(DELETED) | ~is_latest)
        self.by_group.upsert(
            first_per_key(
                flagged_versions, self.by_group.key, [desc_nulls_last(VERSION)]
            )
        )
        return versions.filter(~col(DELETED))


class LiveAggregate(LiveTable):
    """An aggregate table maintained incrementally from stored inputs.

    Regardless of its size, a batch reads only the affected input partitions and upserts only the affected keys.
    """

    def load(self) -> None:
        if not self.table.exists():
            self._load_inputs()
            self.table.replace(self._aggregate())

    def apply(self, batch: DataFrame) -> None:
        affected_keys = materialize(
            self._merge_inputs(batch).select(*self.key).distinct()
        )
        aggregated_df = self._aggregate(affected_keys).withColumn(DELETED, lit(False))
        # Write a tombstone for each key that no longer has an aggregate row.
        self.table.upsert(
            null_safe_join(affected_keys, aggregated_df, self.key, "left").fillna(
                True, DELETED
            )
        )
        # Compact only after the upsert: a retry of this batch needs the superseded input rows to find its keys.
        for table in [*self._input_tables(), self.table]:
            table.compact_if_due()

    @abstractmethod
    def _input_tables(self) -> list[KeyedTable]:
        """Return the tables that store the inputs."""

    @abstractmethod
    def _load_inputs(self) -> None:
        """Load the initial snapshot of each input that does not have one yet."""

    @abstractmethod
    def _merge_inputs(self, batch: DataFrame) -> DataFrame:
        """Merge a batch into the inputs without compacting. Return its rows' current and previous grouping keys."""

    @abstractmethod
    def _aggregate(self, keys: DataFrame | None = None) -> DataFrame:
        """Compute the aggregate for the materialized ``keys``, or all keys if None. Rows for extra keys are ignored."""
