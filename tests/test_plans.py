"""Tests for the generic query plans, verified against brute-force implementations."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from kithgate.plans.components import connected_components, strong_components
from kithgate.plans.joins import range_join
from kithgate.plans.ordering import (
    latest,
    with_preceding_aggregates,
    min_aggregate,
    with_row_number,
    total,
)
from kithgate.plans.paging import BLOCK_ROWS, paginate
from kithgate.plans.routes import find_short_routes
from kithgate.plans.staging import stage
from kithgate.plans.traversal import ARCS_PER_ORIGIN, compute_min_hops, reach_estimates
from tests.support import create_df, collect_sorted_rows

EDGE_SCHEMA = "source_id bigint, target_id bigint"


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    return sorted(
        {
            (rng.randrange(-2, num_nodes), rng.randrange(-2, num_nodes))
            for _ in range(num_edges)
        }
    )


def compute_bfs_depths(edges: list[tuple[int, int]], start: int) -> dict[int, int]:
    depths, frontier, depth = {}, {start}, 1
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {target for source, target in edges if source in frontier} - set(
            depths
        )
        depth += 1
    return depths


def sets_of(components_df) -> set[frozenset]:
    members = defaultdict(list)
    for node, component in components_df.select("node", "component").collect():
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {node for nodes in members.values() for node in nodes}
    )
    return {frozenset(nodes) for nodes in members.values() if len(nodes) > 1}


def test_min_hops_matches_bfs_on_cycles_and_long_chain(any_spark):
    edges = [*random_edges(1, 20, 35), (0, 100), *pairwise(range(100, 116)), (115, 0)]
    origins_df = create_df(
        any_spark,
        "origin bigint, node bigint",
        [(node, node) for node in (0, 5, 110, 999)],
    )
    hops_df = compute_min_hops(
        origins_df, stage(create_df(any_spark, EDGE_SCHEMA, edges)), ["origin"]
    )
    assert collect_sorted_rows(hops_df, "origin", "node", "depth") == sorted(
        (start, node, depth)
        for start in (0, 5, 110, 999)
        for node, depth in compute_bfs_depths(edges, start).items()
    )


def test_min_hops_has_no_depth_limit(spark):
    staged_edges = stage(create_df(spark, EDGE_SCHEMA, pairwise(range(120))))
    hops_df = compute_min_hops(
        create_df(spark, "origin bigint, node bigint", [(0, 0)]),
        staged_edges,
        ["origin"],
    )
    assert collect_sorted_rows(hops_df, "node", "depth") == [
        (node, node + 1) for node in range(120)
    ]


def test_reach_estimates_preserve_small_additions_to_large_sketch(spark):
    # Node 0 has 5000 targets and starts a chain in which each node adds 30 more.
    # Node -1 has a direct edge to all of these nodes.
    chain = [
        *pairwise(range(12)),
        *((node, 100 * node + leaf) for node in range(1, 12) for leaf in range(30)),
    ]
    edges = [*chain, *((0, target) for target in range(10_000, 15_000))]
    first_hops_df = create_df(
        spark, EDGE_SCHEMA, [*edges, *((-1, target) for _, target in edges)]
    )
    estimates = dict(
        collect_sorted_rows(
            reach_estimates(first_hops_df, stage(create_df(spark, EDGE_SCHEMA, edges)))
        )
    )
    assert estimates[0] == estimates[-1] == pytest.approx(len(edges), rel=0.1)
    assert estimates[1] == len(chain) - 1


def test_connected_components(spark):
    edges = [*random_edges(2, 80, 55), *pairwise(range(100, 300))]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {
        frozenset(compute_bfs_depths(undirected_edges, node))
        for node in (*range(-2, 80), 100)
    }
    assert sets_of(connected_components(create_df(spark, EDGE_SCHEMA, edges))) == {
        nodes for nodes in expected if len(nodes) > 1
    }


def test_strongly_connected_components(any_spark):
    # A chain of small cycles, each linked to the next, requires multiple iterations.
    linked_cycles = [
        edge
        for n in range(100, 108, 2)
        for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
    ]
    edges = random_edges(3, 16, 26) + linked_cycles
    reachable = {
        node: compute_bfs_depths(edges, node) for edge in edges for node in edge
    }
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    assert sets_of(strong_components(create_df(any_spark, EDGE_SCHEMA, edges))) == {
        nodes for nodes in expected if len(nodes) > 1
    }


@pytest.mark.parametrize("small_rows", [0, 40, 10_000])
def test_preceding_aggregates_on_skewed_and_regular_keys(session_with, small_rows):
    spark = session_with(
        {
            "spark.kithgate.smallRows": small_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = Random(4)
    rows = [
        (
            rng.choice([1, 1, None, n % 60]),
            n,
            rng.choice([None, None, rng.randint(-9, 9)]),
        )
        for n in range(400)
    ]
    values_by_key, expected = defaultdict(list), {}
    for key, n, value in rows:
        preceding = values_by_key[key]
        expected[n] = (
            (sum(preceding), min(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        preceding += [] if value is None else [value]

    staged = stage(create_df(spark, "key bigint, n bigint, value bigint", rows))
    result_df = with_preceding_aggregates(
        staged,
        ["key"],
        ["n"],
        sum=total("value"),
        low=min_aggregate("value"),
        last=latest("value"),
    )
    assert collect_sorted_rows(result_df, "n", "sum", "low", "last") == [
        (n, *aggs) for n, aggs in expected.items()
    ]


def test_row_numbers_are_consecutive(any_spark):
    staged = stage(any_spark.range(500).selectExpr("(id * 37) % 500 AS n"))
    assert collect_sorted_rows(with_row_number(staged, [], ["n"], "rank")) == [
        (n, n + 1) for n in range(500)
    ]


def test_paginates_across_block_boundaries(any_spark):
    size = 2 * BLOCK_ROWS + 5
    items_df = any_spark.range(size).selectExpr("1 AS list", "id AS item")
    page_requests = [
        (1, 1, 3, 100),
        (2, 1, None, None),
        (3, 1, 0, BLOCK_ROWS),
        (4, 1, 2, size),
        (5, 1, 3, BLOCK_ROWS),
        (6, 2, 1, 9),
    ]
    requests_df = create_df(
        any_spark, "request int, list int, page int, page_size int", page_requests
    )
    grouped_pages = paginate(items_df, requests_df, ["list"], ["item"]).groupBy(
        "request", "total"
    )
    assert collect_sorted_rows(
        grouped_pages.agg(F.min("position"), F.max("item"), F.count("*"))
    ) == [
        (1, size, 201, 299, 100),
        (2, size, 1, size - 1, size),
        (3, size, 1, BLOCK_ROWS - 1, BLOCK_ROWS),
        (5, size, 2 * BLOCK_ROWS + 1, size - 1, 5),
    ]


def test_shorter_path_via_high_degree_node_replaces_longer_path_found_first(spark):
    hub_edges = [(-1, target) for target in range(5, ARCS_PER_ORIGIN + 10)]
    edges = [(0, -1), *((node, node + 1) for node in range(6)), (6, -2), *hub_edges]
    origins_df = create_df(spark, "origin int, node bigint", [(1, 0)])
    hops_df = compute_min_hops(
        origins_df, stage(create_df(spark, EDGE_SCHEMA, edges)), ["origin"]
    )
    assert collect_sorted_rows(hops_df, "node", "depth") == sorted(
        compute_bfs_depths(edges, 0).items()
    )


def test_finds_one_and_two_hop_routes(spark):
    first_hops = random_edges(5, 8, 25)
    second_hops = random_edges(6, 8, 25)
    pairs = random_edges(7, 9, 60)
    edge_dfs = [
        create_df(spark, EDGE_SCHEMA, edges) for edges in (first_hops, second_hops)
    ]
    routes_df = find_short_routes(
        create_df(spark, "a bigint, b bigint", pairs), "a", "b", *edge_dfs
    )
    direct = [(a, b, 1, b) for a, b in pairs if (a, b) in first_hops]
    two_hops = [
        (a, b, 2, via)
        for a, b in pairs
        for source, via in first_hops
        if source == a and (via, b) in second_hops
    ]
    assert collect_sorted_rows(routes_df) == sorted(direct + two_hops)


def test_range_join_matches_points_to_open_intervals(spark):
    rng = Random(8)
    points = [(n % 2, rng.randint(-50, 50)) for n in range(60)] + [(0, 2**62 + 1)]
    intervals = [
        (n % 2, start := rng.randint(-50, 50), start + rng.choice([0, 1, 2, 7, 90]))
        for n in range(40)
    ]
    intervals += [(0, -(2**63), 2**63 - 1), (1, 3, 2**63 - 1), (0, 2**62, 2**62 + 2)]
    joined_df = range_join(
        create_df(spark, "key int, t bigint", points),
        create_df(spark, "key int, opens bigint, closes bigint", intervals),
        ["key"],
        "t",
        "opens",
        "closes",
    )
    assert collect_sorted_rows(joined_df, "key", "t", "opens", "closes") == sorted(
        (
            key,
            t,
            lower,
            upper,
        )
        for key, t in points
        for interval_key, lower, upper in intervals
        if key == interval_key and lower < t < upper
    )
