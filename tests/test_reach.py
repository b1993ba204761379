"""Tests for the per-hop cost of computing a transitive closure."""

from itertools import pairwise

from kithgate.operators import reach
from kithgate.plans import joins
from kithgate.plans.staging import SMALL_ROWS_SETTING, stage
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_small_frontiers_use_columnar_edge_scan_and_skip_hub_detection(
    session_with, monkeypatch
):
    spark = session_with({SMALL_ROWS_SETTING: 10})
    stage_calls = []
    edges = [*pairwise(range(3)), *((100, target) for target in range(200, 400))]
    graph_df = create_df(spark, "source_id bigint, target_id bigint", edges).selectExpr(
        "*", "true AS relays"
    )
    monkeypatch.setattr(
        joins,
        "stage",
        lambda df, **kwargs: stage_calls.append(df) or stage(df, **kwargs),
    )
    assert collect_sorted_rows(
        reach.access_closure(spark.range(1).toDF("user_id"), graph_df)
    ) == [(0, 1, 1), (0, 2, 2)]
    assert len(stage_calls) == 1
    assert "FileScan parquet" in get_physical_plan(
        reach.stage_relay_arcs(graph_df).frame
    )
