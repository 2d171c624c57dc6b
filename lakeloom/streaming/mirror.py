"""Streaming CDC replication and replication lag metrics."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, unix_seconds

from lakeloom.functions.dates import seconds_between, truncate_to_utc_hour
from lakeloom.ingest.mirror import CHANGE_FEEDS, start_replica
from lakeloom.ingest.versions import DELETE_OPERATION, from_change_feed, merge_versions
from lakeloom.operators.combine import union_with_label
from lakeloom.streaming.live_table import LiveTable

LAG_GOAL_SECONDS = 60

_SECONDS_PER_DAY = 86_400


class _LiveMirror(LiveTable):
    """Applies a change feed to a replica. The cost per micro-batch scales with batch size, not table size."""

    mirrored: ClassVar[str]

    def load(self) -> None:
        start_replica(self.source, self.mirrored, self.table)

    def changes(self) -> DataFrame:
        return self.source.stream(CHANGE_FEEDS[self.mirrored])

    def apply(self, batch_df: DataFrame) -> None:
        merge_versions(self.table, from_change_feed(batch_df))


class LiveCustomers(_LiveMirror):
    """Replicates the operational customers table."""

    mirrored = "customers"
    key = ("customer_id",)


class LiveProducts(_LiveMirror):
    """Replicates the operational product catalog."""

    mirrored = "products"
    key = ("product_id",)


class LiveMirrorLag(LiveTable):
    """Tracks change, delete and late-change counts and the maximum lag per replicated table and hour.

    Change events are appended to a ledger partitioned by day. Each micro-batch recomputes the affected hours
    from only those partitions, so a change is counted once even if it is duplicated, late or replayed.
    """

    key = ("table_name", "hour_start")

    def load(self) -> None:
        if not self.table.exists():
            empty_feeds = {
                table: self.source.no_rows(feed) for table, feed in CHANGE_FEEDS.items()
            }
            self.table.replace(self._hourly_lag(_union_change_feeds(empty_feeds)))

    def changes(self) -> DataFrame:
        return _union_change_feeds(
            {table: self.source.stream(feed) for table, feed in CHANGE_FEEDS.items()}
        )

    def apply(self, batch_df: DataFrame) -> None:
        hour_expr = unix_seconds("hour_start")
        # Collects only one value per distinct hour, regardless of the number of changes in the batch.
        affected_hours = [
            start for (start,) in batch_df.select(hour_expr).distinct().collect()
        ]
        if not affected_hours:
            return
        ledger_path = f"{self.folder}/ledger"
        batch_df.write.parquet(ledger_path, mode="append", partitionBy="epoch_day")
        ledger_df = self.spark.read.schema(batch_df.schema).parquet(ledger_path)
        affected_days = sorted({start // _SECONDS_PER_DAY for start in affected_hours})
        self.table.upsert(
            self._hourly_lag(
                ledger_df.filter(
                    col("epoch_day").isin(affected_days)
                    & hour_expr.isin(affected_hours)
                )
            )
        )
        self.table.compact_if_due()

    def _hourly_lag(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.distinct()
            .groupBy(*self.key)
            .agg(
                count("*").alias("change_count"),
                count_if("is_delete").alias("delete_count"),
                count_if(col("lag_seconds") > LAG_GOAL_SECONDS).alias("late_count"),
                F.max("lag_seconds").alias("max_lag_seconds"),
            )
        )


def _union_change_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    columns = [
        col("change_seq"),
        truncate_to_utc_hour("committed_at").alias("hour_start"),
        (col("operation") == DELETE_OPERATION).alias("is_delete"),
        seconds_between("committed_at", "landed_at").alias("lag_seconds"),
        floor(unix_seconds("committed_at") / _SECONDS_PER_DAY).alias("epoch_day"),
    ]
    return union_with_label(
        "table_name",
        {table: feed_df.select(columns) for table, feed_df in feeds.items()},
    )
