"""Query interface of the metric model: measures by name, with any grouping, filters and role."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collate
from pyspark.sql.types import StringType

from lakeloom.errors import ModelError
from lakeloom.functions.money import exact_sum
from lakeloom.medallion import gold
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics.measures import (
    DEFAULT_AGGREGATIONS,
    STANDARD_DIMENSIONS,
    Measure,
    look_up,
    get_measure_names,
    subtotal_columns,
    get_base_aggregates,
)
from lakeloom.operators.combine import full_outer_join_all, union_all
from lakeloom.security.policy import Role
from lakeloom.sources import TableSource

# Allowed values per column. An empty collection leaves the column unfiltered.
Filters = Mapping[str, Collection]


@dataclass(frozen=True)
class MetricModel:
    """Runs metric queries against ``tables``: a stored Gold layer, a secured one, or a :class:`Medallion`.

    If the sales summary is not materialized, ``additive_sales`` avoids building it for additive measures.
    With ``ignore_case``, string filters are case-insensitive; grouping and roles are always case-sensitive.
    """

    tables: TableSource
    additive_sales: Callable[[Collection[str]], DataFrame] | None = None
    ignore_case: bool = False

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str) -> "MetricModel":
        """Create a model directly over the raw tables of an extract."""
        tables = Medallion.of_extract(spark, data_dir)
        return cls(tables, tables.additive_sales)

    def query(
        self,
        table: str,
        by: Sequence[str] = (),
        measures: Sequence[str] = (),
        filters: Filters | None = None,
        role: Role | None = None,
    ) -> DataFrame:
        """Compute the named measures per ``by`` group, or return the distinct groups if no measures are given.

        The role is applied first, so neither filters nor measures can access restricted data.
        """
        if not by and not measures:
            raise ModelError("A request needs a column to group by or a measure.")
        resolved_measures = look_up(measures, table)
        df = self._rows_to_aggregate(table, by, resolved_measures, filters or {}, role)
        agg_exprs = [
            measure.of_rows().alias(measure.name) for measure in resolved_measures
        ]
        return (
            df.groupBy(*by).agg(*agg_exprs) if agg_exprs else df.select(*by).distinct()
        )

    def rows(
        self,
        table: str,
        filters: Filters | None = None,
        role: Role | None = None,
        needs: Iterable[str] = (),
    ) -> DataFrame:
        """Read a Gold table with the role and filters applied. ``needs`` names columns that must be readable."""
        if table not in gold.TABLES:
            raise ModelError(
                f"Unknown table {table}. The model has: {', '.join(gold.TABLES)}."
            )
        df, filters = self.tables.read(table), filters or {}
        if role is not None:
            df = role.restrict(table, df)
        if missing_columns := [
            column for column in (*needs, *filters) if column not in df.columns
        ]:
            raise ModelError(f"{table} has no readable columns {missing_columns}.")
        return self._filtered(df, filters)

    def subtotals(
        self, table: str, by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        """Compute subtotals per ``by`` group, which ``Measure.of_subtotals`` rolls up into the measures."""
        resolved_measures = look_up(measures, table)
        return (
            self._rows_to_aggregate(table, by, resolved_measures, {}, None)
            .groupBy(*by)
            .agg(*subtotal_columns(resolved_measures))
        )

    def totals(self, measures: Sequence[str], role: Role | None = None) -> DataFrame:
        """Return one row of ungrouped measures, each computed from its own table."""
        measures_by_table: dict[str, list[str]] = {}
        for measure in look_up(measures):
            measures_by_table.setdefault(measure.table, []).append(measure.name)
        table_totals = [
            self.query(table, measures=names, role=role)
            for table, names in measures_by_table.items()
        ]
        return (
            full_outer_join_all(table_totals)
            if len(table_totals) > 1
            else table_totals[0]
        ).select(*measures)

    def standard_slices(self, table: str) -> DataFrame:
        """Compute all of a table's measures overall and by each standard dimension separately, in one pass."""
        measures = look_up(get_measure_names(table))
        df = self.rows(table)
        stack_args = [
            "'all', NULL",
            *[
                f"'{column}', CAST({column} AS STRING)"
                for column in STANDARD_DIMENSIONS[table]
            ],
        ]
        unpivoted_df = df.selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, dimension_value)",
        )
        # A placeholder row of nulls affects no measure, and preserves the overall row when the table is empty.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
            "'all' AS dimension"
        )
        grouped = union_all([unpivoted_df, placeholder_df]).groupBy(
            "dimension", "dimension_value"
        )
        return grouped.agg(
            *[measure.of_rows().alias(measure.name) for measure in measures]
        )

    def default_aggregates(
        self, table: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Apply each column's default aggregation to the whole table, returning one row per column."""
        df = self.rows(table)
        defaults = DEFAULT_AGGREGATIONS[table]
        columns = columns or list(defaults)
        if unsupported_columns := [
            column for column in columns if column not in defaults
        ]:
            raise ModelError(
                f"{unsupported_columns} of {table} have no default aggregate. Ask for a measure."
            )
        agg_functions = {"sum": exact_sum, "average": avg}
        aggregated_df = df.agg(
            *[
                agg_functions[defaults[column]](column).alias(column)
                for column in columns
            ]
        )
        stack_args = ", ".join(
            f"'{column}', '{defaults[column]}', {column}" for column in columns
        )
        return aggregated_df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, aggregation, aggregate_value)"
        )

    def _rows_to_aggregate(
        self,
        table: str,
        by: Sequence[str],
        measures: Sequence[Measure],
        filters: Filters,
        role: Role | None,
    ) -> DataFrame:
        dimensions = {*by, *filters}
        measure_columns = {agg.column for agg in get_base_aggregates(measures)}
        is_additive = (
            table == gold.SALES_SUMMARY
            and measure_columns <= gold.ADDITIVE_MEASURES
            and dimensions <= {*gold.SUMMARY_KEY}
        )
        if self.additive_sales and is_additive and role is None:
            return self._filtered(
                self.additive_sales(dimensions | measure_columns), filters
            )
        return self.rows(table, filters, role, needs=by)

    def _filtered(self, df: DataFrame, filters: Filters) -> DataFrame:
        for name, values in filters.items():
            if isinstance(values, str):
                raise ModelError(
                    f"The filter on {name} must be a list of values, not one text."
                )
            if values:
                is_string = isinstance(df.schema[name].dataType, StringType)
                column = (
                    collate(name, "UTF8_LCASE")
                    if self.ignore_case and is_string
                    else col(name)
                )
                predicate = column.isin(
                    [value for value in values if value is not None]
                )
                df = df.filter(
                    predicate | column.isNull() if None in values else predicate
                )
        return df
