"""Streaming job that incrementally updates the Gold sales summary."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from lakeloom.medallion import gold
from lakeloom.medallion.tables import Medallion
from lakeloom.operators.joins import broadcast_if_fits, null_safe_join
from lakeloom.operators.sieve import candidates, should_use_bloom_filter
from lakeloom.sources.keyed_table import KeyedTable
from lakeloom.sources.scratch import materialize
from lakeloom.streaming.live_aggregate import LiveAggregate, DualPartitionedStore
from lakeloom.streaming.orders import LiveCustomerOrders

_SALES_MONTH = "coalesce(100 * year(order_date) + month(order_date), 0)"
_SLICE_ID_SUMMARY_KEY = (gold.SLICE_ID, *gold.ORDER_DIMENSIONS)


class _SummaryOrderFact(LiveCustomerOrders):
    """Order fact table pruned to the columns the summary needs, with customer dimensions encoded as a slice ID."""

    looks_up_ids = True
    columns = (
        "order_id",
        "order_date",
        "customer_id",
        gold.SLICE_ID,
        "category",
        "discount_pct",
        "sales_amount",
    )

    @cached_property
    def slices(self) -> KeyedTable:
        """Lookup from slice ID to customer dimensions. Written once, since customers are fixed at the snapshot."""
        return self._keyed_table("slices", [gold.SLICE_ID])

    def _dimension_rows(self, snapshot: Medallion, name: str) -> DataFrame:
        dimension_df = snapshot.read(name)
        if name != "customers":
            return dimension_df
        dimension_df = materialize(
            dimension_df.select("customer_id", *gold.CUSTOMER_DIMENSIONS)
        )
        self.slices.replace(gold.assign_slice_ids(dimension_df))
        return gold.with_slice_id(dimension_df, self.slices.read()).select(
            "customer_id", gold.SLICE_ID
        )


class LiveSalesSummary(LiveAggregate):
    """Applies new, corrected and voided orders to the sales summary by recomputing their old and new groups."""

    key = gold.SUMMARY_KEY

    def changes(self) -> DataFrame:
        return self._orders.changes()

    @cached_property
    def _orders(self) -> LiveCustomerOrders:
        return _SummaryOrderFact(self.source, f"{self.folder}/orders", self.compaction)

    @cached_property
    def _rows(self) -> DualPartitionedStore:
        orders_by_month = self._keyed_table(
            "orders_by_month", ["order_date", "order_id"], _SALES_MONTH
        )
        return DualPartitionedStore(
            self._orders.table, replace(orders_by_month, few_partitions=True)
        )

    def _input_tables(self) -> list[KeyedTable]:
        return [self._rows.by_id, self._rows.by_group]

    def _load_inputs(self) -> None:
        self._orders.load()
        self._rows.load_groups()

    def _merge_inputs(self, batch_df: DataFrame) -> DataFrame:
        self._orders.merge(batch_df)
        return gold.resolve_slice_ids(
            gold.with_sales_month(self._rows.regroup(batch_df)),
            self._orders.slices.read(),
        )

    def _aggregate(self, keys_df: DataFrame | None = None) -> DataFrame:
        slices_df = self._orders.slices.read()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            with_month_df = gold.with_sales_month(df)
            target_keys_df = gold.with_slice_id(keys_df, slices_df).select(
                *_SLICE_ID_SUMMARY_KEY
            )
            if should_use_bloom_filter(
                with_month_df, _SLICE_ID_SUMMARY_KEY, target_keys_df
            ):
                return candidates(
                    with_month_df, target_keys_df, _SLICE_ID_SUMMARY_KEY
                ).select(df.columns)
            return null_safe_join(
                with_month_df,
                broadcast_if_fits(target_keys_df),
                _SLICE_ID_SUMMARY_KEY,
                "left_semi",
            ).select(df.columns)

        if keys_df is None:
            orders_df = self._rows.by_group.read()
        else:
            months_df = keys_df.selectExpr(
                "make_date(sales_year, sales_month, 1) AS order_date"
            )
            orders_df = self._rows.by_group.read(filter_by_keys, around=months_df)
        return gold.build_summary_by_slice_id(orders_df, slices_df)
