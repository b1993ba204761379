"""Tests for graph traversal when the edge table is too large to broadcast."""

from itertools import pairwise

from pyspark.sql import functions as F

from kithgate.plans.staging import SMALL_ROWS_SETTING, stage
from kithgate.plans.traversal import compute_min_hops
from tests.support import create_df, collect_sorted_rows


def test_traversal_respects_broadcast_row_threshold(session_with, monkeypatch):
    spark = session_with({SMALL_ROWS_SETTING: 4})
    original_broadcast = F.broadcast
    row_counts = []
    # The frontier exceeds the broadcast threshold and then shrinks; the last edge returns to a visited node.
    edges = [*((0, node) for node in range(1, 7)), *pairwise((6, 7, 8, 0))]
    staged_edges = stage(create_df(spark, "source_id bigint, target_id bigint", edges))
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    hops_df = compute_min_hops(
        create_df(spark, "origin bigint, node bigint", [(0, 0)]),
        staged_edges,
        ["origin"],
    )
    assert collect_sorted_rows(hops_df, "node", "depth") == [
        (0, 1),
        *((node, 2) for node in range(1, 7)),
        (7, 3),
        (8, 4),
    ]
    assert max(row_counts) <= 4
