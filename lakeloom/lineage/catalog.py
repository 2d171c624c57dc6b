"""Graph traversals over the catalog, which has one row per item and direct dependency (``upstream_id``).

Edges may be duplicated, form cycles, or reference items no longer in the catalog. Traversal depth is unlimited.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col

from lakeloom.operators.graph import find_nearest_origins, find_shortest_paths
from lakeloom.operators.joins import dimension_join
from lakeloom.sources.scratch import materialize

CONSUMER_TYPES = ("report", "data_agent")


def _downstream_edges(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr("upstream_id AS node", "item_id AS next_node").dropna()


def _select_origins(catalog: DataFrame, condition: Column) -> DataFrame:
    return catalog.filter(condition).selectExpr("item_id AS origin")


def find_dependents(catalog: DataFrame, condition: Column) -> DataFrame:
    """Return ``item_id``, ``dependent_id`` and ``hops`` for all downstream dependents of items matching ``condition``."""
    paths = find_shortest_paths(
        _select_origins(catalog, condition), _downstream_edges(catalog)
    )
    return paths.filter("hops > 0").selectExpr(
        "origin AS item_id", "node AS dependent_id", "hops"
    )


def roots(catalog: DataFrame) -> DataFrame:
    """Return the ids with no upstream dependencies, and whether each is still in the catalog."""
    item_ids = catalog.selectExpr(
        "item_id AS root_id", "true AS listed", "upstream_id IS NOT NULL AS reads"
    )
    upstream_ids = catalog.selectExpr(
        "upstream_id AS root_id", "false AS listed", "false AS reads"
    ).dropna()
    ids = (
        item_ids.union(upstream_ids)
        .groupBy("root_id")
        .agg(
            bool_or("listed").alias("root_in_catalog"), bool_or("reads").alias("reads")
        )
    )
    return ids.filter("NOT reads").drop("reads")


def find_root_sources(
    catalog: DataFrame, item_types: Sequence[str] = CONSUMER_TYPES
) -> DataFrame:
    """Return the root sources of each item of the given types, with the minimum hop count.

    The traversal starts at the roots, so it only tracks each item's roots. Traversing upstream from the
    consumers would track all of their ancestors.
    """
    root_nodes = materialize(roots(catalog))
    paths = find_shortest_paths(
        root_nodes.selectExpr("root_id AS origin"), _downstream_edges(catalog)
    )
    reachable = paths.filter("hops > 0").selectExpr(
        "node AS item_id", "origin AS root_id", "hops"
    )
    consumers = (
        catalog.filter(col("item_type").isin(list(item_types)))
        .select("item_id")
        .distinct()
    )
    consumer_roots = dimension_join(
        reachable, consumers, "item_id", "left_semi", row_id="root_id"
    )
    enriched = dimension_join(
        consumer_roots,
        root_nodes,
        "root_id",
        "inner",
        row_id="item_id",
        probe=reachable,
    )
    return enriched.select("item_id", "root_id", "hops", "root_in_catalog")


def propagate_label(catalog: DataFrame, label: str) -> DataFrame:
    """Return whether each item has or inherits ``label``, with the nearest labeled origin and its hop count."""
    nearest = find_nearest_origins(
        _select_origins(catalog, col("sensitivity_label") == label),
        _downstream_edges(catalog),
    )
    items = catalog.selectExpr("item_id AS node").distinct()
    return items.join(nearest, "node", "left").selectExpr(
        "node AS item_id",
        "origin IS NOT NULL AS labeled",
        "origin AS origin_id",
        "hops",
    )
