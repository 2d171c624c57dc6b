"""All Silver and Gold tables as lazy query plans over raw inputs."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import MissingInputError
from lakeloom.medallion import gold, silver
from lakeloom.operators.dedup import deduplicate_by_key
from lakeloom.sources import TableSource
from lakeloom.sources.extract import Extract
from lakeloom.sources.schemas import BRONZE, select_declared_columns


class Medallion:
    """Silver and Gold tables computed on demand, without materialization.

    It has the same read interface as a stored layer, so every report, audit and model runs on either.
    Spark optimizes the full plan from Bronze to the result and prunes unused columns and joins.

    ``keyed`` names the Bronze tables known to hold one row per id; they skip the deduplication shuffle.
    """

    def __init__(self, bronze: TableSource, keyed: Collection[str] = ()):
        self.bronze = bronze
        self._keyed = keyed

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str) -> "Medallion":
        """Create an instance backed by the Parquet extract in ``data_dir``."""
        return cls(Extract(spark, data_dir))

    def read(self, table: str) -> DataFrame:
        """Return a Silver or Gold table by name."""
        if table not in silver.TABLES + gold.TABLES:
            raise MissingInputError(f"There is no Silver or Gold table named {table}.")
        return getattr(self, table)

    def chosen_rows(self, table: str) -> DataFrame:
        """Return the raw rows that Silver is built from, deduplicated by id."""
        df = select_declared_columns(table, self.bronze.read(table))
        return df if table in self._keyed else deduplicate_by_key(df, BRONZE[table].key)

    def ids(self, table: str) -> DataFrame:
        """Return a Silver table's distinct ids. If conforming drops no ids, only the Bronze key column is read."""
        df = (
            self.read(table)
            if table in ("regions", "orders")
            else self.bronze.read(table)
        )
        return df.select(BRONZE[table].key).distinct()

    def additive_sales(self, columns: Collection[str]) -> DataFrame:
        """Return a cheaper substitute for the given sales summary ``columns``, valid only for sums."""
        return gold.additive_sales(self.orders, self.customers, self.products, columns)

    @cached_property
    def regions(self) -> DataFrame:
        """One row per region id."""
        return silver.regions(
            select_declared_columns("regions", self.bronze.read("regions"))
        )

    @cached_property
    def products(self) -> DataFrame:
        """One typed row per product."""
        return silver.cast_to_silver_types(self.chosen_rows("products"))

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer, enriched with region attributes."""
        return silver.conform_customers(self.chosen_rows("customers"), self.regions)

    @cached_property
    def orders(self) -> DataFrame:
        """One typed row per order with a positive sales amount."""
        return silver.conform_orders(self.chosen_rows("orders"))

    @cached_property
    def support_tickets(self) -> DataFrame:
        """One typed row per ticket."""
        return silver.cast_to_silver_types(self.chosen_rows("support_tickets"))

    @cached_property
    def customer_orders(self) -> DataFrame:
        """The order fact table."""
        return silver.customer_orders(
            self.orders, self.customers, self.products, self.bronze.read("orders")
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Order totals per customer, category and month: the input to the sales summary."""
        return gold.purchases(self.orders, self.customers, self.products)

    @cached_property
    def sales_summary(self) -> DataFrame:
        """Monthly sales by geography, segment, industry and category."""
        return gold.sales_summary(self.purchases)

    @cached_property
    def customer_360(self) -> DataFrame:
        """One row per customer, with order and support metrics."""
        order_totals = gold.order_summary(self.orders)
        ticket_totals = gold.ticket_summary(self.support_tickets)
        return gold.customer_360(self.customers, order_totals, ticket_totals)

    @cached_property
    def executive_kpis(self) -> DataFrame:
        """The single KPI row."""
        return gold.executive_kpis(self.customer_360)
