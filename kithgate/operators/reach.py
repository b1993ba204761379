"""Reachability in the grant graph (see `grants.stage_grant_graph`), before user rights are applied.

A path has one or two grants with cascading disabled, and any number with it enabled. Neither the user nor the
reached id is checked for existence or deletion. `lanes` are extra join keys shared by the users and the graph,
used to traverse several variants of the graph, such as view and edit, in one job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.filters import lookup
from kithgate.plans import joins
from kithgate.plans.joins import FanOutJoin, skew_join
from kithgate.plans.routes import find_short_routes
from kithgate.plans.staging import Staged, stage, stage_as_table
from kithgate.plans.traversal import (
    compute_min_hops,
    find_upstream_nodes,
    find_shortest_paths,
)

# With cascading enabled, in-degree underestimates how many users reach a contact, so assume at least this many.
MIN_HUB_USERS = 10


def direct_access(
    users: DataFrame, graph: DataFrame, lanes: Sequence[str] = ()
) -> DataFrame:
    """Return the contacts one hop from each user."""
    arcs = graph.selectExpr(*lanes, "source_id AS user_id", "target_id AS contact_id")
    return users.select("user_id", *lanes).join(arcs, ["user_id", *lanes])


def join_second_hops(
    first_hops: DataFrame, graph: DataFrame, *arc_exprs: str, lanes: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the outgoing relay arcs of its `contact_id`, adding `target_id` and the SQL `arc_exprs`."""
    relay_arcs = graph.where("relays").selectExpr(
        *lanes, "source_id AS contact_id", "target_id", *arc_exprs
    )
    return FanOutJoin(relay_arcs, [*lanes, "contact_id"]).join(first_hops)


def inherited_access(
    users: DataFrame, graph: DataFrame, lanes: Sequence[str] = ()
) -> DataFrame:
    """Return the contacts one or two hops from each user, with the minimum `depth`."""
    first_hops = direct_access(users, graph, lanes)
    second_hops = join_second_hops(first_hops, graph, lanes=lanes).selectExpr(
        "user_id", *lanes, "target_id", "2"
    )
    return (
        first_hops.selectExpr("*", "1 AS depth")
        .union(second_hops)
        .groupBy("user_id", *lanes, "contact_id")
        .agg(F.expr("min(depth) AS depth"))
    )


def access_closure(
    users: DataFrame, graph: DataFrame, lanes: Sequence[str] = ()
) -> DataFrame:
    """Return the contacts transitively reachable from each user, with the minimum hop count as `depth`."""
    first_hops = direct_access(users, graph, lanes).withColumnRenamed(
        "contact_id", "node"
    )
    reachable = compute_min_hops(
        first_hops, stage_relay_arcs(graph, lanes), ["user_id"], lanes
    )
    return reachable.withColumnRenamed("node", "contact_id")


def access_paths(users: DataFrame, graph: DataFrame) -> DataFrame:
    """Return `access_closure` with the shortest `path` of ids from user to contact, breaking ties lexicographically."""
    initial_paths = direct_access(users, graph).selectExpr(
        "user_id", "array(user_id, contact_id) AS path"
    )
    return find_shortest_paths(
        initial_paths, stage_relay_arcs(graph), ["user_id"]
    ).withColumnRenamed("node", "contact_id")


def stage_relay_arcs(graph: DataFrame, lanes: Sequence[str] = ()) -> Staged:
    """Stage and count the arcs that can extend a path, for reuse across traversal iterations."""
    return stage_as_table(
        graph.where("relays").select(*lanes, "source_id", "target_id")
    )


def find_relay_hubs(graph: DataFrame, path_threshold: int | None = None) -> Staged:
    """Find the contacts, as `source_id`, whose estimated path count (in-degree * out-degree) exceeds the threshold."""
    endpoints = graph.selectExpr(
        "stack(2, source_id, int(relays), 0, target_id, 0, 1) AS (source_id, onward, incoming)"
    )
    degrees = endpoints.groupBy("source_id").agg(
        F.expr("sum(onward) AS count"), F.expr("sum(incoming) AS visitors")
    )
    hub_condition = f"double(count) * greatest(visitors, {MIN_HUB_USERS}) > {path_threshold or joins.HUB_ROWS} AND count > 1"
    return stage(degrees.where(hub_condition).drop("visitors"))


def find_affected_users(
    changed_sources: DataFrame, users: DataFrame, graph: DataFrame, cascade: bool
) -> DataFrame:
    """Find users whose paths may use a grant from a `source_id` in `changed_sources`. No others can be affected."""
    sources = changed_sources.selectExpr("source_id AS node")
    if cascade:
        upstream = find_upstream_nodes(sources, graph)
    else:
        upstream = sources.union(
            lookup(graph, sources.toDF("target_id")).select("source_id")
        )
    return lookup(users, upstream.toDF("user_id"))


def truncate_at_hubs(hubs: Staged, graph: DataFrame) -> DataFrame:
    """Return a graph in which paths can reach the hubs but not pass through them."""
    if not hubs.rows:
        return graph
    with_hub_counts = graph.join(hubs.hinted, "source_id", "left")
    return with_hub_counts.withColumn(
        "relays", F.expr("relays AND count IS NULL")
    ).drop("count")


def filter_within_two_hops(
    pairs: DataFrame, graph: DataFrame, grant_condition: str = "true"
) -> DataFrame:
    """Return the distinct rows of `pairs` whose contact is one or two hops from the user, with `depth`.

    This checks the given pairs without computing any user's full reachable set. Every grant on the path must
    satisfy `grant_condition`, a SQL predicate on the columns of `graph` and `pairs`.
    """
    routes = find_short_routes(
        pairs, "user_id", "contact_id", graph, graph.where("relays"), grant_condition
    )
    return routes.groupBy(*pairs.columns).agg(F.expr("min(hops) AS depth"))


def within_reach(
    pairs: DataFrame, graph: DataFrame, lanes: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows of `pairs` whose contact is transitively reachable from the user, with `depth`.

    Traversal from each user stops at the first hub on each path. A hub's transitive closure is computed once
    and shared by all users who reach it.
    """
    user_keys = ["user_id", *lanes]
    pair_keys = ["user_id", *lanes, "contact_id"]
    users = pairs.select(*user_keys).distinct()
    hubs = find_relay_hubs(graph)
    truncated_reach = access_closure(users, truncate_at_hubs(hubs, graph), lanes)
    if not hubs.rows:
        return lookup(truncated_reach, pairs)

    hub_entries = truncated_reach.join(
        hubs.hinted, F.expr("contact_id = source_id")
    ).selectExpr(*user_keys, "source_id", "depth AS lead")
    hub_closure = access_closure(
        hub_entries.selectExpr("source_id AS user_id", *lanes).distinct(), graph, lanes
    )
    reachable_via_hubs = (
        pairs.join(hub_entries, user_keys)
        .join(
            hub_closure.withColumnRenamed("user_id", "source_id"),
            ["source_id", *lanes, "contact_id"],
        )
        .selectExpr(*pair_keys, "lead + depth AS depth")
    )
    return (
        lookup(truncated_reach, pairs)
        .unionByName(reachable_via_hubs)
        .groupBy(*pair_keys)
        .agg(F.expr("min(depth) AS depth"))
    )


def neighbours_within_reach(
    asks: DataFrame, links: DataFrame, graph: DataFrame
) -> DataFrame:
    """For each (`user_id`, `anchor_id`), return the anchor's linked contacts transitively reachable from the user.

    As in `within_reach`, results are computed once per hub and shared by all users who reach it.
    """
    link_arcs = links.selectExpr(
        "contact_id AS source_id", "anchor_id AS target_id"
    ).distinct()

    def find_reachable_neighbours(closure: DataFrame, pairs: DataFrame) -> DataFrame:
        closure_arcs = closure.selectExpr(
            "user_id AS source_id", "contact_id AS target_id"
        )
        routes = find_short_routes(
            pairs, "user_id", "anchor_id", closure_arcs, link_arcs
        )
        return routes.where("hops = 2").selectExpr(
            "user_id", "anchor_id", "via_id AS contact_id"
        )

    hubs = find_relay_hubs(graph)
    truncated_reach = access_closure(
        asks.select("user_id").distinct(), truncate_at_hubs(hubs, graph)
    )
    if not hubs.rows:
        return find_reachable_neighbours(truncated_reach, asks)
    hub_entries = truncated_reach.join(
        hubs.hinted, F.expr("contact_id = source_id")
    ).select("user_id", "source_id")
    queries_with_hubs = stage(asks.join(hub_entries, "user_id")).frame
    hub_queries = queries_with_hubs.selectExpr(
        "source_id AS user_id", "anchor_id"
    ).distinct()
    hub_neighbours = find_reachable_neighbours(
        access_closure(hub_queries.select("user_id").distinct(), graph), hub_queries
    )
    reachable_via_hubs = queries_with_hubs.join(
        hub_neighbours.withColumnRenamed("user_id", "source_id"),
        ["source_id", "anchor_id"],
    )
    return (
        find_reachable_neighbours(truncated_reach, asks)
        .unionByName(reachable_via_hubs.drop("source_id"))
        .distinct()
    )


def neighbours_within_two_hops(
    asks: DataFrame, links: DataFrame, graph: DataFrame
) -> DataFrame:
    """For each (`user_id`, `anchor_id`), return the anchor's linked contacts that are within two hops of the user.

    `links` has `anchor_id` and `contact_id`. Either the anchor or the user may be a hub, so each query
    starts from the side with the smaller fan-out: it either checks each of the anchor's links, or computes
    the user's reachable set and looks it up in the links.
    """
    link_counts = links.groupBy("anchor_id").agg(F.expr("count(1) AS links"))
    route_counts = _count_routes(asks.select("user_id").distinct(), graph)
    queries_with_counts = stage(
        skew_join(
            skew_join(asks, link_counts, ["anchor_id"]), route_counts, ["user_id"]
        )
    ).frame
    columns = ["user_id", "anchor_id", "contact_id"]

    anchor_side_candidates = (
        queries_with_counts.where("links <= routes")
        .join(links, "anchor_id")
        .select(*columns)
        .distinct()
    )
    user_side_queries = queries_with_counts.where("links > routes")
    user_side_candidates = user_side_queries.join(
        inherited_access(user_side_queries.select("user_id").distinct(), graph),
        "user_id",
    )
    return (
        filter_within_two_hops(anchor_side_candidates, graph)
        .select(*columns)
        .union(lookup(user_side_candidates, links).select(*columns))
    )


def _count_routes(users: DataFrame, graph: DataFrame) -> DataFrame:
    """Count the one- and two-hop routes from each user, to estimate the cost of computing their reachable set."""
    fan_out = (
        graph.where("relays")
        .groupBy(F.expr("source_id AS contact_id"))
        .agg(F.expr("count(1) AS onward"))
    )
    return (
        skew_join(direct_access(users, graph), fan_out, ["contact_id"], "left")
        .groupBy("user_id")
        .agg(F.expr("sum(1 + coalesce(onward, 0)) AS routes"))
    )
