"""The three pages of the customer report. Each visual is a single query against the metric model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from lakeloom.errors import ModelError
from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.metrics.measures import MEASURES
from lakeloom.metrics.model import Filters, MetricModel


@dataclass(frozen=True)
class Visual:
    """A report visual. Cards have no grouping columns; slicers and detail tables have no measures."""

    table: str
    by: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    def compute(
        self, model: MetricModel, selection: Mapping[str, Filters] | None = None
    ) -> DataFrame:
        """Compute the visual's data, applying the per-table slicer filters and cross-filters in ``selection``.

        The Gold tables have no relationships, so a filter on one never affects a visual on the other.
        """
        return model.query(
            self.table, self.by, self.measures, (selection or {}).get(self.table)
        )


Page = Mapping[str, Visual]


def _make_measure_visual(measure: str, *by: str) -> Visual:
    return Visual(MEASURES[measure].table, by, (measure,))


EXECUTIVE_PAGE: Page = {
    "total_sales": _make_measure_visual("total_sales"),
    "active_customers": _make_measure_visual("active_customers"),
    "order_count": _make_measure_visual("order_count"),
    "average_satisfaction": _make_measure_visual("average_satisfaction"),
    "sales_by_region": _make_measure_visual("total_sales", "sales_region"),
    "sales_trend": _make_measure_visual("total_sales", "sales_year", "sales_month"),
    "sales_by_segment": _make_measure_visual("total_sales", "segment"),
}
CUSTOMER_PAGE: Page = {
    "customer_table": Visual(
        CUSTOMER_360,
        by=("customer_name", "segment", "industry", "country"),
        measures=("lifetime_sales", "support_tickets", "average_satisfaction"),
    ),
    "lifetime_by_industry": _make_measure_visual("lifetime_sales", "industry"),
    "lifetime_by_owner": _make_measure_visual("lifetime_sales", "account_owner"),
    "country_slicer": Visual(CUSTOMER_360, by=("country",)),
    "segment_slicer": Visual(CUSTOMER_360, by=("segment",)),
}
SUPPORT_PAGE: Page = {
    "support_tickets": _make_measure_visual("support_tickets"),
    "average_satisfaction": _make_measure_visual("average_satisfaction"),
    "critical_tickets": _make_measure_visual("critical_tickets"),
    "tickets_by_industry": _make_measure_visual("support_tickets", "industry"),
    "support_detail": Visual(
        CUSTOMER_360,
        by=(
            "customer_name",
            "support_ticket_count",
            "critical_ticket_count",
            "sensitivity_tier",
        ),
    ),
}
PAGES = {
    "executive": EXECUTIVE_PAGE,
    "customer": CUSTOMER_PAGE,
    "support": SUPPORT_PAGE,
}


def compute_cards(model: MetricModel, page: Page) -> DataFrame:
    """Compute all cards on a page as a single row, with one aggregation per Gold table."""
    return model.totals(
        [
            measure
            for visual in page.values()
            if not visual.by
            for measure in visual.measures
        ]
    )


def get_slicer_values(
    model: MetricModel, page: Page, table: str = CUSTOMER_360
) -> DataFrame:
    """Return the distinct values of all the page's slicers on ``table`` in a single pass."""
    slicer_cols = [
        v.by[0]
        for v in page.values()
        if v.table == table and len(v.by) == 1 and not v.measures
    ]
    return (
        model.rows(table).unpivot([], slicer_cols, "slicer", "slicer_value").distinct()
    )


def compute_cross_filters(
    model: MetricModel, page: Page, source_visual: str
) -> DataFrame:
    """Compute the page's other visuals, cross-filtered by each category in ``source_visual``.

    The table is pre-aggregated once for all categories and visuals. Cards on other tables are not filtered.
    """
    table, (filter_col,) = page[source_visual].table, page[source_visual].by
    targets = {name: visual for name, visual in page.items() if name != source_visual}
    if any(
        len(v.measures) != 1 or (v.by and v.table != table) for v in targets.values()
    ):
        raise ModelError(
            "Clicks can be precomputed for cards, and for one-measure charts on the clicked table."
        )
    dimensions = list(
        dict.fromkeys(dim for visual in targets.values() for dim in visual.by)
    )
    measure_names = [
        visual.measures[0] for visual in targets.values() if visual.table == table
    ]

    def build_cell_key(name: str, visual: Visual) -> Column:
        dimension_cols = [
            (col(dim) if dim in visual.by else lit(None)).alias(dim)
            for dim in dimensions
        ]
        return struct(lit(name).alias("visual"), *dimension_cols)

    def get_value(visual: Visual) -> Column:
        return (
            col(visual.measures[0])
            if visual.table == table
            else visual.compute(model).scalar()
        )

    subtotals = model.subtotals(table, [filter_col, *dimensions], measure_names)
    cells = subtotals.withColumn(
        "cell", explode(array([build_cell_key(*entry) for entry in targets.items()]))
    )
    agg_df = cells.groupBy(filter_col, "cell").agg(
        *[MEASURES[m].of_subtotals().alias(m) for m in dict.fromkeys(measure_names)]
    )
    values = [
        when(col("cell.visual") == name, get_value(visual).cast("double"))
        for name, visual in targets.items()
    ]
    selected_col = col(filter_col).alias(f"selected_{filter_col}")
    return agg_df.select(
        selected_col, "cell.*", coalesce(*values).alias("measure_value")
    )
