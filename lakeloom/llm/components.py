"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step redirects edges to the minimum node of a neighbourhood, so chains collapse in a logarithmic number of
iterations and the edge count never grows. Neighbourhoods are aggregated and joined back, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from lakeloom.llm.corpus import store
from lakeloom.operators.joins import find_hot_keys, salted_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in ``pairs`` with its ``root``, the minimum node of its component.

    ``pairs`` is an undirected edge list with two columns of node ids.
    """
    ordered_pairs = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = store(ordered_pairs.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_symmetrize_edges(edges), "node")
        edges = store(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, root), struct(root AS node, node AS root)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("least"))
    )
    return nodes.filter("degree > 1 AND least < node").count() == 0


def _with_min_neighbour(edges: DataFrame, hot_keys: list) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return salted_join(
        edges, min_neighbours, "node", "inner", row_id="root", hot=hot_keys
    )


def _large_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot_keys).filter(
        "root > node"
    )
    return neighbours.selectExpr("root AS node", "least(node, least) AS root")


def _small_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbours = _with_min_neighbour(edges, hot_keys)
    return neighbours.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
