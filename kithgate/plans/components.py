"""Connected and strongly connected components over a DataFrame of `source_id`, `target_id` edges.

Both compare nodes by `xxhash64`, which maps 64-bit ids one to one, so that increasing ids along a path
do not cost one iteration per node. The returned `component` labels are arbitrary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.plans.joins import skew_join, union_all
from kithgate.plans.staging import Staged, stage, stage_as_table
from kithgate.plans.traversal import propagate

# Each contraction merges nodes up to this many hops from a centre.
CONTRACTION_RADIUS = 4

# Dead-end trimming repeats while each pass leaves less than this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.7


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` with an edge to or from another node, ignoring direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the minimum hash within a few
    hops, and nodes with the same minimum merge into one node of the next, much smaller graph. The iteration count
    therefore grows with the logarithm of the graph's size, not with its diameter. Edges and labels grow with the
    graph, so no join has a broadcast hint; they are materialized as tables, and Spark plans from their actual sizes.
    """
    undirected = _symmetrize_arcs(edges)
    levels: list[DataFrame] = []
    while not levels or undirected.rows:
        min_hashes = stage_as_table(_find_min_hash_in_radius(undirected.frame)).frame
        levels.append(
            min_hashes.selectExpr(
                "*", f"struct({len(levels)} AS level, value) AS component"
            )
        )
        undirected = _symmetrize_arcs(
            undirected.frame.where("source_id < target_id")
            .join(min_hashes.toDF("source_id", "new_source"), "source_id")
            .join(min_hashes.toDF("target_id", "new_target"), "target_id")
            .selectExpr("new_source AS source_id", "new_target AS target_id")
        )

    labels = levels.pop()
    for finer in reversed(levels):
        coarser = labels.selectExpr("node AS value", "component AS merged")
        labels = finer.join(coarser, "value", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels.select("node", "component")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` on a cycle with another node. Singleton components may also appear.

    Each node receives the minimum label among the nodes that reach it and among those it reaches. If the two
    are equal, the node is strongly connected to that label's origin. An edge whose endpoints differ on either
    label is on no cycle, so dropping it splits the remaining graph into small subgraphs for the next iteration.
    """
    remaining = _trim_dead_ends(edges.where("source_id != target_id"))
    components = [
        remaining.frame.selectExpr("source_id AS node", "target_id AS component").limit(
            0
        )
    ]
    while remaining.rows:
        labels = _propagate_min_labels(remaining)
        components.append(
            labels.frame.where("upstream = downstream").selectExpr(
                "node", "upstream AS component"
            )
        )
        unassigned = labels.hinted.where("upstream != downstream")
        same_label_edges = remaining.frame.join(
            unassigned.withColumnRenamed("node", "source_id"), "source_id"
        ).join(
            unassigned.withColumnRenamed("node", "target_id"),
            ["target_id", "upstream", "downstream"],
            "left_semi",
        )
        remaining = _trim_dead_ends(same_label_edges)
    return union_all(components)


def condense(edges: DataFrame) -> DataFrame:
    """Compute `strong_components` for graphs with very long cycles. Each label is the hash of a node in the component.

    Labels propagate only a few hops per iteration, so two kinds of edge are contracted first, in a logarithmic number
    of iterations: reciprocal edges, and edges whose source has out-degree 1 and whose target has in-degree 1. The
    nodes of a contracted group lie on a cycle together or not at all.
    """
    trimmed = _trim_dead_ends(edges.where("source_id != target_id").distinct())
    previous_count = None
    while trimmed.rows and (
        previous_count is None or trimmed.rows < TRIM_RATIO_THRESHOLD * previous_count
    ):
        trimmed, previous_count = _trim_dead_ends(trimmed.frame), trimmed.rows
    edges = trimmed.frame
    sole_outgoing, sole_incoming = (
        edges.groupBy(key)
        .agg(F.min(other).alias(other), F.count("*").alias("arcs"))
        .where("arcs = 1")
        .drop("arcs")
        for key, other in (("source_id", "target_id"), ("target_id", "source_id"))
    )
    reciprocal = edges.join(
        edges.toDF("target_id", "source_id"), edges.columns, "left_semi"
    )
    merged = connected_components(
        reciprocal.unionByName(
            sole_outgoing.join(sole_incoming, edges.columns, "left_semi")
        )
    )
    leaders = merged.groupBy("component").agg(
        F.expr("min(node) AS leader"), F.expr("count(1) AS nodes")
    )
    groups = stage_as_table(
        skew_join(merged, leaders, ["component"]).select("node", "leader", "nodes")
    ).frame

    contracted = stage_as_table(
        edges.join(
            groups.toDF("source_id", "source_leader", "nodes"), "source_id", "left"
        )
        .join(groups.selectExpr("node AS target_id", "leader"), "target_id", "left")
        .groupBy(
            F.expr("nvl(source_leader, source_id) AS source_id"),
            F.expr("nvl(leader, target_id) AS target_id"),
        )
        .agg(F.expr("count(1) >= max(nodes) AS is_closed"))
    ).frame
    sccs = strong_components(contracted).toDF("leader", "component")
    cycles = skew_join(
        sccs,
        sccs.groupBy("component").count().where("count > 1"),
        ["component"],
        "left_semi",
    )
    cyclic_groups = contracted.where("source_id = target_id AND is_closed").selectExpr(
        "source_id AS leader"
    )
    labels = cycles.join(cyclic_groups, "leader", "full").selectExpr(
        "leader", "nvl(component, xxhash64(leader)) AS component"
    )
    return (
        skew_join(groups, labels, ["leader"])
        .where("node != leader")
        .select("node", "component")
        .union(labels)
    )


def _symmetrize_arcs(edges: DataFrame) -> Staged:
    return stage_as_table(
        edges.where("source_id != target_id")
        .selectExpr(
            "stack(2, source_id, target_id, target_id, source_id) AS (source_id, target_id)"
        )
        .distinct()
    )


def _find_min_hash_in_radius(edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum hash within the contraction radius as `value`."""
    min_hashes = edges.groupBy("source_id").agg(
        F.expr("min(least(xxhash64(source_id), xxhash64(target_id))) AS value")
    )
    for _ in range(CONTRACTION_RADIUS - 1):
        min_hashes = (
            skew_join(edges, min_hashes, ["source_id"])
            .selectExpr("explode(array(source_id, target_id)) AS source_id", "value")
            .groupBy("source_id")
            .agg(F.expr("min(value) AS value"))
        )
    return min_hashes.withColumnRenamed("source_id", "node")


def _trim_dead_ends(edges: DataFrame) -> Staged:
    """Drop edges whose source has no incoming edges or whose target has no outgoing edges."""
    edges = stage_as_table(edges.select("source_id", "target_id")).frame
    with_incoming = edges.selectExpr("target_id AS source_id").distinct()
    with_outgoing = edges.selectExpr("source_id AS target_id").distinct()
    trimmed = skew_join(
        skew_join(edges, with_incoming, ["source_id"], "left_semi"),
        with_outgoing,
        ["target_id"],
        "left_semi",
    )
    return stage_as_table(trimmed)


def _propagate_min_labels(edges: Staged) -> Staged:
    bidirectional_edges = edges.frame.selectExpr(
        "stack(2, true, source_id, target_id, false, target_id, source_id) AS (is_forward, source_id, target_id)"
    )
    seeds = (
        bidirectional_edges.selectExpr("source_id AS node")
        .distinct()
        .selectExpr(
            "explode(array(true, false)) AS is_forward",
            "node",
            "xxhash64(node) AS value",
        )
    )
    return stage(
        propagate(seeds, stage(bidirectional_edges), "value", lanes=["is_forward"])
        .groupBy("node")
        .agg(
            F.expr("min(value) FILTER (WHERE is_forward) AS upstream"),
            F.expr("min(value) FILTER (WHERE NOT is_forward) AS downstream"),
        )
    )
