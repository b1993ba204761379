"""Find one- and two-hop paths between given node pairs without expanding both endpoints' neighbourhoods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage_as_table

_ANCHOR_KEYS = ["_at_start", "_anchor"]


def find_short_routes(
    pairs: DataFrame,
    start_col: str,
    end_col: str,
    first_hop: DataFrame,
    second_hop: DataFrame,
    edge_filter: str = "true",
) -> DataFrame:
    """Return each row of `pairs` once per path from `start_col` to `end_col`, with the path length in `hops`.

    A path is a `first_hop` edge to `via_id`, optionally followed by a `second_hop` edge. Both DataFrames
    have `source_id`, `target_id` and the same attribute columns. `edge_filter` is a SQL predicate over those
    attributes and the pair's columns that every edge of a path must satisfy.

    Each pair is expanded from its lower-degree endpoint and completed by a lookup at the other, which
    avoids enumerating the neighbours of a high-degree node.
    """
    attribute_cols = [
        name for name in first_hop.columns if name not in ("source_id", "target_id")
    ]
    outgoing = first_hop.selectExpr(
        "true AS _at_start",
        "source_id AS _anchor",
        "target_id AS via_id",
        *attribute_cols,
    )
    incoming = second_hop.selectExpr("false", "target_id", "source_id", *attribute_cols)
    endpoints = pairs.selectExpr(
        f"stack(2, true, {start_col}, false, {end_col}) AS (_at_start, _anchor)"
    ).distinct()
    edges = stage_as_table(
        skew_join(outgoing.union(incoming), endpoints, _ANCHOR_KEYS, "left_semi")
    ).frame

    degrees = edges.groupBy(*_ANCHOR_KEYS).agg(F.expr("count(1) AS _fan"))
    out_degrees = degrees.where("_at_start").selectExpr(
        f"_anchor AS {start_col}", "_fan AS _fan_out"
    )
    in_degrees = degrees.where("NOT _at_start").selectExpr(
        f"_anchor AS {end_col}", "_fan AS _fan_in"
    )
    two_hop = (
        skew_join(skew_join(pairs, out_degrees, [start_col]), in_degrees, [end_col])
        .selectExpr(
            "*",
            "_fan_out <= _fan_in AS _at_start",
            f"if(_at_start, {start_col}, {end_col}) AS _anchor",
        )
        .join(edges, _ANCHOR_KEYS)
        .where(edge_filter)
        .selectExpr(
            *pairs.columns,
            "NOT _at_start",
            f"if(_at_start, {end_col}, {start_col})",
            "via_id",
            "2",
        )
    )
    one_hop = pairs.selectExpr(
        "*",
        "true AS _at_start",
        f"{start_col} AS _anchor",
        f"{end_col} AS via_id",
        "1 AS hops",
    )
    return (
        one_hop.union(two_hop)
        .join(edges, [*_ANCHOR_KEYS, "via_id"])
        .where(edge_filter)
        .selectExpr(*pairs.columns, "hops", "via_id")
    )
