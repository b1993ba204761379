"""Tests for the reachability index, verified against a direct graph traversal."""

from itertools import pairwise, product
from random import Random

import pytest
from kithgate.operators.reach_index import ReachIndex
from kithgate.plans.staging import stage_as_table
from tests.support import contacts, create_df, request, collect_sorted_rows, user

GRAPH_SCHEMA = "source_id bigint, target_id bigint, can_edit boolean, relays boolean"


def materialize_index(graph_df) -> ReachIndex:
    index = ReachIndex.of(graph_df)
    return ReachIndex(
        stage_as_table(index.members).frame, stage_as_table(index.labels).frame
    )


def random_graph(seed: int) -> list[tuple]:
    """Generate random edges plus a ring, a chain ending in a two-node cycle, a chain on a cycle and a self-loop."""
    rng = Random(seed)
    deleted_nodes = rng.sample(range(30), 4)
    edges = {
        (rng.randrange(30), rng.randrange(30)): rng.random() < 0.7 for _ in range(48)
    }
    fixed_paths = [
        [40, 41, 42, 43, 40],
        [3, 44, 45, 46, 47, 48, 47],
        [5, 50, 51, 52, 53, 5],
        [54, 54, 55],
    ]
    edges |= {edge: True for path in fixed_paths for edge in pairwise(path)}
    return [
        (*edge, can_edit, edge[0] not in deleted_nodes)
        for edge, can_edit in edges.items()
    ]


def find_reachable_nodes(graph: list[tuple], start: int, action: str) -> set[int]:
    edges = [
        (source, target, relays)
        for source, target, can_edit, relays in graph
        if can_edit or action == "view"
    ]
    visited = {target for source, target, _ in edges if source == start}
    while (
        frontier := {
            target for source, target, relays in edges if relays and source in visited
        }
        - visited
    ):
        visited |= frontier
    return visited


@pytest.mark.concurrent
@pytest.mark.parametrize("seed", [1, 2, None])
def test_index_matches_graph_traversal(spark, seed):
    graph = random_graph(seed) if seed else []
    index = materialize_index(create_df(spark, GRAPH_SCHEMA, graph))
    queries = [*product(range(57), ["edit", "view"])]
    expected = sorted(
        (*query, target)
        for query in queries
        for target in find_reachable_nodes(graph, *query)
    )
    users_df = create_df(spark, "user_id bigint, action string", queries)
    assert (
        collect_sorted_rows(
            index.confirmed(
                users_df.selectExpr("*", "explode(sequence(0L, 56L)) AS contact_id")
            )
        )
        == expected
    )
    assert collect_sorted_rows(index.reached(users_df)) == expected


def test_indexes_long_cycle_without_materializing_all_pairs(spark):
    # Each of 50,000 contacts can edit the next one in the cycle and view one leaf contact.
    size = 50_000
    edges_expr = f"stack(2, (id + 1) % {size}, true, {size} + id, false) AS (target_id, can_edit)"
    index = materialize_index(
        spark.range(size).selectExpr("id AS source_id", edges_expr, "true AS relays")
    )
    assert index.members.count() + index.labels.count() < 7 * size

    target_expr = f"(id * 7919) % {size}"
    pairs_expr = f"stack(3, 'ring', id, {target_expr}, 'leaf', id, {size} + {target_expr}, 'back', {size} + id, id)"
    pairs_df = spark.range(size).selectExpr(
        f"{pairs_expr} AS (kind, user_id, contact_id)"
    )
    allowed_df = index.confirmed(
        pairs_df.selectExpr("*", "explode(array('view', 'edit')) AS action")
    )
    assert collect_sorted_rows(allowed_df.groupBy("kind", "action").count()) == [
        ("leaf", "view", size),
        ("ring", "edit", size),
        ("ring", "view", size),
    ]
