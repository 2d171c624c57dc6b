"""Multi-source breadth-first search on graphs of any depth, including cyclic graphs.

``origins`` has the column ``origin``; ``edges`` has ``node`` and ``next_node``. Results have ``origin``,
``node`` and ``hops``, and include each origin itself at 0 hops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from lakeloom.operators.combine import union_all
from lakeloom.operators.joins import fits_broadcast, find_hot_keys, salted_join
from lakeloom.sources.scratch import materialize

# A longer checkpoint interval saves writes but may waste work traversing cycles.
_HOPS_PER_CHECKPOINT = 4


def find_shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per origin and reachable node, with the minimum hop count."""
    return _breadth_first_search(origins, edges, ["origin", "node"], _shortest_per_pair)


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest origin for each reachable node, breaking ties by the smallest origin.

    Only the nearest origin is propagated, so the cost scales with the number of edges rather than node pairs.
    """
    return _breadth_first_search(origins, edges, ["node"], _nearest_per_node)


def _shortest_per_pair(paths: DataFrame) -> DataFrame:
    return paths.groupBy("origin", "node").agg(F.min("hops").alias("hops"))


def _nearest_per_node(paths: DataFrame) -> DataFrame:
    nearest_df = paths.groupBy("node").agg(
        F.min(struct("hops", "origin")).alias("best")
    )
    return nearest_df.select("best.origin", "node", "best.hops")


def _breadth_first_search(
    origins: DataFrame,
    edges: DataFrame,
    key: list[str],
    deduplicate_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Expand the frontier until no new keys are found. ``deduplicate_paths`` keeps the best path per ``key``.

    Each iteration checkpoints its paths to a separate directory to truncate the plan, and shuffles only
    those paths. A path may revisit a key between checkpoints. Such paths are pruned from the frontier at
    the next checkpoint and removed by the final deduplication.
    """
    graph, depth = _MaterializedEdges(edges), 0
    frontier = origins.distinct().selectExpr("origin", "origin AS node", "0 AS hops")
    levels, checkpoints = [frontier], []
    while True:
        for _ in range(graph.stride):
            # Deduplicate after every hop, or paths that repeatedly branch and rejoin would grow exponentially.
            frontier = deduplicate_paths(graph.extend(frontier))
            levels.append(frontier)
        depth += graph.stride
        checkpoints.append(materialize(union_all(levels)))
        all_paths = union_all(checkpoints)
        last_level = checkpoints[-1].filter(col("hops") == depth)
        if last_level.isEmpty():
            return deduplicate_paths(all_paths)
        visited = all_paths.filter(col("hops") < depth)
        if fits_broadcast(last_level):
            # Avoid shuffling checkpointed paths. Matching keys are a subset of the last level, so broadcast them too.
            visited = broadcast(
                visited.join(broadcast(last_level), key, "left_semi")
                .select(key)
                .distinct()
            )
        frontier = last_level.join(visited, key, "left_anti")
        levels = []


class _MaterializedEdges:
    """Deduplicated, materialized edges with a join strategy chosen by their size and skew.

    Above the broadcast threshold, either side of the join can be skewed: the edges by a node with high
    out-degree (a hub), and the paths by a node with high in-degree (a funnel). Path skew moves downstream
    with each hop, so graphs with funnels are checkpointed and checked for hot keys at every hop.
    """

    def __init__(self, edges: DataFrame):
        distinct_edges = materialize(
            edges.filter(col("node") != col("next_node")).distinct()
        )
        # Spark would infer this filter only where another hop follows, and then compute each level twice.
        self._rows = distinct_edges.filter(col("next_node").isNotNull())
        self._small = fits_broadcast(distinct_edges)
        self._hubs = [] if self._small else find_hot_keys(distinct_edges, "node")
        self._has_funnels = not self._small and bool(
            find_hot_keys(distinct_edges, "next_node")
        )
        self.stride = 1 if self._has_funnels else _HOPS_PER_CHECKPOINT

    def extend(self, paths: DataFrame) -> DataFrame:
        """Extend each path by one hop along every outgoing edge of its last node."""
        if self._has_funnels and (hot_nodes := find_hot_keys(paths, "node")):
            is_hot = col("node").isin(hot_nodes)
            hot_edges = self._rows.filter(is_hot)
            hot_paths = salted_join(
                paths.filter(is_hot),
                hot_edges,
                "node",
                "inner",
                row_id="origin",
                hot=hot_nodes,
            )
            joined_df = hot_paths.unionByName(self._join(paths.filter(~is_hot)))
        else:
            joined_df = self._join(paths)
        return joined_df.selectExpr("origin", "next_node AS node", "hops + 1 AS hops")

    def _join(self, paths: DataFrame) -> DataFrame:
        if self._hubs:
            return salted_join(
                self._rows, paths, "node", "inner", row_id="next_node", hot=self._hubs
            )
        return paths.join(broadcast(self._rows) if self._small else self._rows, "node")
