"""The report's customer visuals for every viewer at once: each mapped user, and the static United States role.

Customer 360 is scanned once and subtotalled per owner. Only those few rows fan out to the viewers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.metrics.measures import look_up, get_base_aggregates
from lakeloom.metrics.model import MetricModel
from lakeloom.operators.combine import union_all
from lakeloom.reports.pages import CUSTOMER_PAGE, SUPPORT_PAGE, Page
from lakeloom.security.owners import OWNER, OWNER_ROLE, USER, get_distinct_grants
from lakeloom.security.policy import STATIC_ROLE, in_home_country

PER_VIEWER_VISUALS: Page = {
    **{
        name: CUSTOMER_PAGE[name]
        for name in ("lifetime_by_industry", "lifetime_by_owner")
    },
    **{
        f"slicer_{column}": CUSTOMER_PAGE[f"{column}_slicer"]
        for column in ("country", "segment")
    },
    **{
        name: visual
        for name, visual in SUPPORT_PAGE.items()
        if name != "support_detail"
    },
}

_CELL_KEY = ["visual", "group_value"]


def compute_visuals_per_viewer(
    model: MetricModel, owner_map: DataFrame, visuals: Page = PER_VIEWER_VISUALS
) -> DataFrame:
    """Compute ``visuals`` over the customers each viewer can access.

    Returns ``role_name``, ``user_principal_name``, ``visual``, ``group_value`` and ``measure_value``. Each visual
    must have at most one grouping column and one measure. Viewers with no visible customers get only empty cards.
    """
    measure_names = sorted(
        {measure for visual in visuals.values() for measure in visual.measures}
    )
    grain = sorted(
        {
            OWNER,
            "country",
            *[column for visual in visuals.values() for column in visual.by],
        }
    )
    owner_scope = concat(lit("accounts of "), OWNER)
    scopes = array_compact(array(owner_scope, when(in_home_country(), STATIC_ROLE)))
    subtotals = model.subtotals(CUSTOMER_360, grain, measure_names).withColumn(
        "scope", explode(scopes)
    )
    agg_exprs = [
        agg.of_subtotals().alias(agg.name)
        for agg in get_base_aggregates(look_up(measure_names))
    ]
    scope_totals = (
        subtotals.select("*", _explode_cells(visuals))
        .groupBy("scope", *_CELL_KEY)
        .agg(*agg_exprs)
    )

    user_scopes = get_distinct_grants(owner_map).select(
        lit(OWNER_ROLE).alias("role_name"), USER, owner_scope.alias("scope")
    )
    static_role_cols = [
        lit(STATIC_ROLE).alias(column) for column in ("role_name", "scope")
    ]
    viewers = union_all(
        [
            user_scopes,
            owner_map.sparkSession.range(1, numPartitions=1).select(static_role_cols),
        ]
    )
    empty_cards = viewers.select(
        "*",
        _explode_cells(
            {name: visual for name, visual in visuals.items() if not visual.by}
        ),
    )
    values = [
        when(col("visual") == name, measure.of_subtotals().cast("double"))
        for name, visual in visuals.items()
        for measure in look_up(visual.measures)
    ]
    cells = union_all([viewers.join(scope_totals, "scope"), empty_cards]).groupBy(
        "role_name", USER, *_CELL_KEY
    )
    return cells.agg(coalesce(*values).alias("measure_value"))


def _explode_cells(visuals: Page) -> Column:
    """Explode each input row into one row per visual, with the visual's name and grouping value."""
    groups = {
        name: col(visual.by[0]) if visual.by else lit(None)
        for name, visual in visuals.items()
    }
    cells = [
        struct(lit(name).alias("name"), group.cast("string").alias("group"))
        for name, group in groups.items()
    ]
    return inline(array(cells)).alias(*_CELL_KEY)
