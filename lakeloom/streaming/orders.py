"""Streaming jobs that incrementally update Silver orders and the order fact table."""

from collections.abc import Sequence
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakeloom.concurrency import run_concurrently
from lakeloom.ingest.versions import from_increments, load_snapshot, unseen_versions
from lakeloom.medallion import silver
from lakeloom.medallion.tables import Medallion
from lakeloom.operators.combine import union_all
from lakeloom.operators.dedup import (
    first_per_key,
    ascending_nulls_last,
    deduplicate_by_key,
)
from lakeloom.operators.joins import dimension_join
from lakeloom.sources.keyed_table import DELETED, KeyedTable
from lakeloom.sources.schemas import BRONZE, ORDERS
from lakeloom.streaming.live_table import LiveTable

_DATE_TEXT = "_order_date_text"


class LiveSilverOrders(LiveTable):
    """Conforms Bronze orders to Silver as files arrive.

    As in the batch build, deduplication keeps the raw row that sorts first among all rows seen for an ID.
    Casting preserves that sort order for every column except the date, so the raw date string is also stored.
    If the selected row is not a sale, it is stored as a tombstone so that its ID stays excluded.
    """

    key = (ORDERS.key,)
    looks_up_ids = True

    def load(self) -> None:
        if not self.table.exists():
            self.table.replace(self._conform(self.source.no_rows("orders")))

    def changes(self) -> DataFrame:
        return self.source.stream("orders")

    def apply(self, batch_df: DataFrame) -> None:
        if self.table.is_empty():
            self.table.replace(self._conform(deduplicate_by_key(batch_df, ORDERS.key)))
            return
        stored_df = self.table.history_of(batch_df).withColumn("_stored", lit(True))
        sort_columns = [
            _DATE_TEXT if column == "order_date" else column
            for column in ORDERS.columns[1:]
        ]
        # Break ties in favor of the stored row, so an exact duplicate writes nothing.
        sort_order = ascending_nulls_last([*sort_columns, "_stored"])
        deduplicated_df = first_per_key(
            union_all([stored_df, self._conform(batch_df)]), self.key, sort_order
        )
        self.table.upsert(deduplicated_df.filter(col("_stored").isNull()))
        self.table.compact_if_due()

    @staticmethod
    def _conform(raw_df: DataFrame) -> DataFrame:
        typed_df = silver.cast_to_silver_types(
            raw_df.withColumn(_DATE_TEXT, col("order_date"))
        )
        return typed_df.withColumn(DELETED, ~silver.is_sale())


class LiveCustomerOrders(LiveTable):
    """Applies new, corrected and voided orders to the fact table. Dimensions stay fixed at the snapshot."""

    key = (ORDERS.key,)
    columns: ClassVar[Sequence[str]] = silver.CUSTOMER_ORDER_COLUMNS

    def load(self) -> None:
        if self.table.exists():
            return
        snapshot = Medallion(self.source)
        run_concurrently(
            self.spark,
            [
                partial(self._store_dimension, snapshot, name)
                for name in self._dimensions
            ],
        )
        customers_df, products_df = (
            dimension.read() for dimension in self._dimensions.values()
        )
        fact_df = silver.customer_orders(
            snapshot.orders,
            customers_df,
            products_df,
            self.source.read("orders"),
            self.columns,
        )
        load_snapshot(self.table, fact_df)

    def changes(self) -> DataFrame:
        return self.source.stream("order_increments")

    def apply(self, batch_df: DataFrame) -> None:
        self.merge(batch_df)
        self.table.compact_if_due()

    def merge(self, increments_df: DataFrame) -> None:
        """Upsert the latest version of each order, as a tombstone if it is not a sale to a known customer."""
        customers_df, products_df = (
            dimension.read() for dimension in self._dimensions.values()
        )
        orders_df = silver.cast_to_silver_types(
            unseen_versions(self.table, from_increments(increments_df))
        )
        known_customers_df = customers_df.withColumn("known", lit(True))
        enriched_df = dimension_join(
            orders_df,
            known_customers_df,
            "customer_id",
            "left",
            row_id=ORDERS.key,
            probe=increments_df,
        )
        is_valid_sale = silver.is_sale() & col("known").isNotNull()
        self.table.upsert(
            silver.with_product(enriched_df, products_df).withColumn(
                DELETED, ~is_valid_sale
            )
        )

    @cached_property
    def _dimensions(self) -> dict[str, KeyedTable]:
        return {
            name: self._keyed_table(name, [BRONZE[name].key])
            for name in ("customers", "products")
        }

    def _store_dimension(self, snapshot: Medallion, name: str) -> None:
        if not self._dimensions[name].exists():
            self._dimensions[name].replace(self._dimension_rows(snapshot, name))

    def _dimension_rows(self, snapshot: Medallion, name: str) -> DataFrame:
        return snapshot.read(name)
