"""Tests for catalog graph traversal, checked against a reference breadth-first search."""

import random
from collections import deque

import pytest
from pyspark.sql.functions import col

from lakeloom.lineage import catalog
from lakeloom.operators.graph import find_nearest_origins, find_shortest_paths
from tests.rows import item
from tests.support import make_df, make_input_df, collect_sorted_rows


def find_reference_paths(origins, edges) -> list[tuple]:
    paths = []
    for origin in set(origins):
        hops, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for neighbor in {dst for src, dst in edges if src == node} - hops.keys():
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
        paths += [(origin, node, distance) for node, distance in hops.items()]
    return sorted(paths)


@pytest.fixture(scope="module")
def tangle(spark):
    """Build a random graph with duplicate edges, self-loops, a long cycle and a shortcut into the cycle."""
    rng = random.Random(3)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(50)] + [
        (7, 7),
        (0, 110),
    ]
    edges += [(100 + step, 100 + (step + 1) % 17) for step in range(17)]
    origins = [0, 0, 5, 9, 100, 999]
    input_dfs = make_df(spark, "origin bigint", zip(origins)), make_df(
        spark, "node bigint, next_node bigint", edges + edges
    )
    return input_dfs, find_reference_paths(origins, edges)


def test_shortest_paths(tangle):
    input_dfs, reference_paths = tangle
    assert collect_sorted_rows(find_shortest_paths(*input_dfs)) == reference_paths


def test_nearest_origins(tangle):
    input_dfs, reference_paths = tangle
    nearest_by_node = {}
    for origin, node, hops in sorted(
        reference_paths, key=lambda path: (path[2], path[0])
    ):
        nearest_by_node.setdefault(node, (origin, node, hops))
    assert collect_sorted_rows(find_nearest_origins(*input_dfs)) == sorted(
        nearest_by_node.values()
    )


def test_shortest_paths_with_high_fan_out(spark, cluster_sized):
    fan_out_df = spark.range(10, 40_010).selectExpr("1L AS node", "id AS next_node")
    edges_df = fan_out_df.union(
        make_df(spark, "node bigint, next_node bigint", [(0, 1), (10, 2)])
    )
    paths_df = find_shortest_paths(make_df(spark, "origin bigint", [(0,)]), edges_df)
    assert collect_sorted_rows(paths_df.groupBy("hops").count()) == [
        (0, 1),
        (1, 1),
        (2, 40_000),
        (3, 1),
    ]


def test_shortest_paths_with_high_fan_in(spark, cluster_sized):
    fan_in_df = spark.range(10, 40_010).selectExpr("id AS node", "1L AS next_node")
    edges_df = fan_in_df.union(
        make_df(
            spark, "node bigint, next_node bigint", [(1, 2), (2, 1), (10, 3), (3, 4)]
        )
    )
    paths_df = find_shortest_paths(fan_in_df.selectExpr("node AS origin"), edges_df)
    assert collect_sorted_rows(paths_df.groupBy("hops").count()) == [
        (0, 40_000),
        (1, 40_001),
        (2, 40_001),
    ]


@pytest.fixture(scope="module")
def small_catalog(spark):
    rows = [
        item(1, "source", label="Confidential"),
        item(2, "gold_table", 1, "Internal"),
        item(2, "gold_table", 3),
        item(3, "semantic_model", 2),
        item(4, "report", 3),
        item(4, "report", 99),
        item(5, "report", 5),
    ]
    return make_input_df(spark, "catalog_lineage", rows)


def test_item_in_cycle_is_not_its_own_dependent(small_catalog):
    assert collect_sorted_rows(
        catalog.find_dependents(small_catalog, col("item_id") == 2)
    ) == [(2, 3, 1), (2, 4, 2)]


def test_upstream_trace_stops_at_sources_and_inputs_missing_from_catalog(small_catalog):
    assert collect_sorted_rows(catalog.find_root_sources(small_catalog)) == [
        (4, 1, 3, True),
        (4, 99, 1, False),
    ]


def test_label_propagates_through_items_with_other_labels(small_catalog):
    assert collect_sorted_rows(
        catalog.propagate_label(small_catalog, "Confidential")
    ) == [
        (1, True, 1, 0),
        (2, True, 1, 1),
        (3, True, 1, 2),
        (4, True, 1, 3),
        (5, False, None, None),
    ]
