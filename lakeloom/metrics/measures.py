"""The ten certified measures, each defined once.

A measure is an additive aggregate of a Gold column, or the ratio of two. It can therefore be computed from
rows or rolled up from subtotals, which lets sliced and per-user metrics pre-aggregate before fanning out.

Measures operate at Gold grain by design. Active customers sums the summary's distinct counts, and the
two averages are means of means. :mod:`lakeloom.metrics.drift` compares them with order-level values.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull

from lakeloom.errors import ModelError
from lakeloom.functions.money import exact_sum
from lakeloom.medallion.gold import CUSTOMER_360, EXECUTIVE_KPIS, SALES_SUMMARY

_AGGREGATES = {"sum": F.sum, "money": exact_sum, "count": count}


@dataclass(frozen=True)
class AdditiveAggregate:
    """An additive aggregate of one column."""

    kind: Literal["sum", "money", "count"]
    column: str

    @property
    def name(self) -> str:
        """The name of this aggregate's column in a DataFrame of subtotals."""
        return f"_{self.kind}_{self.column}"

    def of_one_row(self) -> Column:
        """Return a single row's contribution to the aggregate."""
        value = col(self.column)
        return value.isNotNull().cast("bigint") if self.kind == "count" else value

    def of_rows(self) -> Column:
        """Return the aggregate expression over table rows."""
        return _AGGREGATES[self.kind](self.column)

    def of_subtotals(self) -> Column:
        """Return the aggregate expression that rolls up subtotals."""
        return (
            zeroifnull(F.sum(self.name))
            if self.kind == "count"
            else _AGGREGATES[self.kind](self.name)
        )


@dataclass(frozen=True)
class Measure:
    """A measure defined as ``total``, optionally divided by ``per``. A zero or null denominator yields null."""

    name: str
    table: str
    total: AdditiveAggregate
    per: AdditiveAggregate | None = None

    def of_one_row(self) -> Column:
        """Return the measure expression for a single row of its table."""
        return self._evaluate(AdditiveAggregate.of_one_row)

    def of_rows(self) -> Column:
        """Return the aggregate expression over rows of the measure's table."""
        return self._evaluate(AdditiveAggregate.of_rows)

    def of_subtotals(self) -> Column:
        """Return the aggregate expression that rolls up the measure from :func:`subtotal_columns`."""
        return self._evaluate(AdditiveAggregate.of_subtotals)

    def _evaluate(self, to_column: Callable[[AdditiveAggregate], Column]) -> Column:
        return (
            try_divide(to_column(self.total), to_column(self.per))
            if self.per
            else to_column(self.total)
        )


def _mean_components(column: str) -> tuple[AdditiveAggregate, AdditiveAggregate]:
    return AdditiveAggregate("sum", column), AdditiveAggregate("count", column)


_SALES = AdditiveAggregate("money", "total_sales")
_BUYERS = AdditiveAggregate("sum", "active_customers")

MEASURES = {
    measure.name: measure
    for measure in (
        Measure("total_sales", SALES_SUMMARY, _SALES),
        Measure("active_customers", SALES_SUMMARY, _BUYERS),
        Measure("order_count", SALES_SUMMARY, AdditiveAggregate("sum", "order_count")),
        Measure("average_sales_per_customer", SALES_SUMMARY, _SALES, per=_BUYERS),
        Measure(
            "average_discount_pct",
            SALES_SUMMARY,
            *_mean_components("average_discount_pct"),
        ),
        Measure(
            "lifetime_sales", CUSTOMER_360, AdditiveAggregate("money", "lifetime_sales")
        ),
        Measure(
            "support_tickets",
            CUSTOMER_360,
            AdditiveAggregate("sum", "support_ticket_count"),
        ),
        Measure(
            "average_satisfaction",
            CUSTOMER_360,
            *_mean_components("average_satisfaction_score"),
        ),
        Measure(
            "critical_tickets",
            CUSTOMER_360,
            AdditiveAggregate("sum", "critical_ticket_count"),
        ),
        Measure(
            "customer_count", CUSTOMER_360, AdditiveAggregate("count", "customer_id")
        ),
    )
}

# The dimensions that each table's measures are usually grouped by.
STANDARD_DIMENSIONS = {
    SALES_SUMMARY: (
        "sales_region",
        "country",
        "segment",
        "industry",
        "category",
        "sales_year",
        "sales_month",
    ),
    CUSTOMER_360: ("sales_region", "country", "segment", "industry"),
}

# The aggregation used when a column is queried without a measure. Other columns have no default.
DEFAULT_AGGREGATIONS = {
    SALES_SUMMARY: {
        "total_sales": "sum",
        "active_customers": "sum",
        "order_count": "sum",
        "average_discount_pct": "average",
    },
    CUSTOMER_360: {
        "order_count": "sum",
        "lifetime_sales": "sum",
        "support_ticket_count": "sum",
        "average_satisfaction_score": "average",
        "critical_ticket_count": "sum",
    },
    EXECUTIVE_KPIS: {
        "total_customers": "sum",
        "total_sales": "sum",
        "total_orders": "sum",
        "total_support_tickets": "sum",
        "average_satisfaction_score": "average",
    },
}


def get_measure_names(table: str) -> list[str]:
    """Return the names of a table's measures."""
    return [name for name, measure in MEASURES.items() if measure.table == table]


def look_up(names: Iterable[str], table: str | None = None) -> list[Measure]:
    """Look up measures by name. If ``table`` is given, all must belong to it, as the Gold tables differ in grain."""
    names = list(names)
    if unknown_names := [name for name in names if name not in MEASURES]:
        raise ModelError(
            f"Unknown measures {unknown_names}. The model has: {', '.join(MEASURES)}."
        )
    if mismatched_names := [
        name for name in names if table not in (None, MEASURES[name].table)
    ]:
        raise ModelError(
            f"{mismatched_names} are not measures of {table}. One grouping cannot mix Gold tables."
        )
    return [MEASURES[name] for name in names]


def get_base_aggregates(measures: Iterable[Measure]) -> list[AdditiveAggregate]:
    """Return the distinct additive aggregates that ``measures`` depend on."""
    return list(
        dict.fromkeys(
            agg for measure in measures for agg in (measure.total, measure.per) if agg
        )
    )


def subtotal_columns(measures: Iterable[Measure]) -> list[Column]:
    """Return the aggregate expressions from which ``measures`` can be rolled up to any coarser grain."""
    return [agg.of_rows().alias(agg.name) for agg in get_base_aggregates(measures)]
