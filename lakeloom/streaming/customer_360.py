"""Gold customer 360, maintained incrementally from three streams."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeloom.concurrency import run_concurrently
from lakeloom.ingest.incremental_copy import INCREMENTS
from lakeloom.ingest.mirror import CHANGE_FEEDS
from lakeloom.ingest.versions import (
    VERSION,
    from_change_feed,
    from_increments,
    load_snapshot,
    unseen_versions,
)
from lakeloom.medallion import gold, silver
from lakeloom.medallion.tables import Medallion
from lakeloom.operators.combine import union_with_label, union_all
from lakeloom.operators.joins import dimension_join
from lakeloom.operators.sieve import candidates, should_use_bloom_filter
from lakeloom.sources.keyed_table import DELETED, KeyedTable, all_rows
from lakeloom.sources.schemas import BRONZE
from lakeloom.streaming.live_aggregate import LiveAggregate, DualPartitionedStore

# The columns that customer 360 needs from each Silver table.
_STORED_COLUMNS = {
    "customers": silver.CUSTOMER_COLUMNS,
    "orders": ("order_id", "customer_id", "order_date", "sales_amount"),
    "support_tickets": ("ticket_id", "customer_id", "priority", "satisfaction_score"),
}


class LiveCustomer360(LiveAggregate):
    """Customer 360, updated from customer changes, order increments and ticket increments.

    The feeds run as one query, so the table has a single writer. Orders and tickets are stored even if
    their customer has not arrived yet. Reassigning one also recomputes its previous customer.
    """

    key = ("customer_id",)

    def changes(self) -> DataFrame:
        feeds = {
            table: from_increments(self.source.stream(feed))
            for table, feed in INCREMENTS.items()
        }
        feeds["customers"] = from_change_feed(
            self.source.stream(CHANGE_FEEDS["customers"])
        )
        return union_with_label("table_name", feeds)

    @cached_property
    def _inputs(self) -> dict[str, KeyedTable]:
        return {
            table: self._table_by_id(table, [BRONZE[table].key])
            for table in _STORED_COLUMNS
        }

    @cached_property
    def _activity(self) -> dict[str, DualPartitionedStore]:
        def get_table_by_customer(table: str) -> KeyedTable:
            return self._table_by_id(
                f"{table}_by_customer", ["customer_id", BRONZE[table].key]
            )

        return {
            table: DualPartitionedStore(
                self._inputs[table], get_table_by_customer(table)
            )
            for table in INCREMENTS
        }

    def _input_tables(self) -> list[KeyedTable]:
        return [
            *self._inputs.values(),
            *[store.by_group for store in self._activity.values()],
        ]

    def _load_inputs(self) -> None:
        run_concurrently(
            self.spark, [partial(self._load, table) for table in self._inputs]
        )

    def _load(self, table: str) -> None:
        if not self._inputs[table].exists():
            load_snapshot(
                self._inputs[table],
                Medallion(self.source).read(table).select(*_STORED_COLUMNS[table]),
            )
        if table in self._activity:
            self._activity[table].load_groups()

    def _merge_inputs(self, batch: DataFrame) -> DataFrame:
        # Collects at most three rows. Tables with no changes in this batch are skipped.
        min_versions = batch.groupBy("table_name").agg(F.min(VERSION)).collect()
        merges = [
            partial(
                self._merge, _select_table_increments(batch, table), table, min_version
            )
            for table, min_version in min_versions
        ]
        affected_dfs = [batch.limit(0), *run_concurrently(self.spark, merges)]
        return union_all(df.select("customer_id") for df in affected_dfs).dropna()

    def _merge(self, versions: DataFrame, table: str, min_version: int) -> DataFrame:
        """Upsert one table's row versions and return rows identifying the affected customers."""
        target = self._inputs[table]
        new_versions = unseen_versions(target, versions, min_version)
        if table == "customers":
            target.upsert(
                silver.conform_customers(new_versions, Medallion(self.source).regions)
            )
            return versions
        is_deleted = ~silver.is_sale() if table == "orders" else lit(False)
        target.upsert(
            silver.cast_to_silver_types(new_versions).withColumn(DELETED, is_deleted)
        )
        return self._activity[table].regroup(versions)

    def _aggregate(self, keys: DataFrame | None = None) -> DataFrame:
        def filter_by_keys(table: str, df: DataFrame) -> DataFrame:
            if should_use_bloom_filter(df, self.key, keys):
                return candidates(df, keys, self.key)
            return filter_by_customers(df, keys, BRONZE[table].key)

        def read_input(table: str) -> DataFrame:
            input_table = (
                self._activity[table].by_group
                if table in self._activity
                else self._inputs[table]
            )
            return input_table.read(
                all_rows if keys is None else partial(filter_by_keys, table),
                around=keys,
            )

        customers, orders, tickets = run_concurrently(
            self.spark, [partial(read_input, table) for table in self._inputs]
        )
        return gold.customer_360(
            customers, gold.order_summary(orders), gold.ticket_summary(tickets)
        )


def filter_by_customers(df: DataFrame, customers: DataFrame, row_id: str) -> DataFrame:
    """Semi join ``df`` to ``customers``, salting the largest accounts if ``customers`` is too large to broadcast."""
    return dimension_join(df, customers, "customer_id", "left_semi", row_id=row_id)


def _select_table_increments(batch: DataFrame, table: str) -> DataFrame:
    return batch.filter(col("table_name") == table).select(
        *BRONZE[table].columns, VERSION, DELETED
    )
