"""Measure how much two-hop access depends on each individual relationship.

Ignoring self-loops, two routes between the same user and contact never share a relationship. A pair can
therefore lose access only if it has exactly one route, and only through a grant on that route that is
backed by a single relationship.

Routes through a user's top intermediary (the one with the highest out-degree, possibly a hub) are counted
rather than enumerated. Each is the only route to its contact unless one of the user's other routes, which
are enumerated, also reaches that contact.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.dates import is_live
from kithgate.operators.grants import (
    stage_grant_graph,
    grant_arcs,
    granting_relationships,
)
from kithgate.operators.reach import join_second_hops
from kithgate.plans.joins import skew_join, union_all
from kithgate.plans.staging import stage_as_table
from kithgate.sources.tables import Tables


def compute_revocation_impact(
    users: DataFrame, tables: Tables, as_of: date
) -> DataFrame:
    """Return `pairs_lost` and `users_affected` for each granting relationship, if it alone were disabled."""
    arcs = grant_arcs(tables.contact_relationship, as_of).selectExpr(
        "source_id",
        "target_id",
        "if(relationships = 1, relationship_id, NULL) AS sole_id",
    )
    graph = stage_grant_graph(arcs, tables.contact)
    relay_arcs = graph.where("relays AND source_id != target_id")
    direct_grants = graph.selectExpr(
        "source_id AS user_id", "target_id AS contact_id", "sole_id AS first_id"
    )
    direct_grants = direct_grants.join(users, "user_id", "left_semi")

    top_intermediaries = _find_top_intermediaries(direct_grants, relay_arcs)
    listed_pairs = _enumerate_pairs(direct_grants, top_intermediaries, relay_arcs)
    listed_losses = listed_pairs.where("routes = 1").selectExpr(
        "explode(array(first_id, nullif(second_id, first_id))) AS relationship_id",
        "user_id",
        "1L AS pairs",
    )
    relationships = granting_relationships(
        tables.contact_relationship.where(is_live(as_of))
    )
    zero_losses = relationships.selectExpr("id AS relationship_id", "0L AS pairs")
    return (
        union_all(
            [
                zero_losses,
                listed_losses,
                *_count_unlisted_losses(listed_pairs, top_intermediaries, relay_arcs),
            ]
        )
        .where("relationship_id IS NOT NULL")
        .groupBy("relationship_id")
        .agg(
            F.expr("sum(pairs) AS pairs_lost"),
            F.expr(
                "count(DISTINCT user_id) + sum(if(user_id IS NULL, pairs, 0)) AS users_affected"
            ),
        )
    )


def _find_top_intermediaries(
    direct_grants: DataFrame, relay_arcs: DataFrame
) -> DataFrame:
    """Return each user's directly granted contact with the highest out-degree, and the relationship granting it."""
    out_degrees = relay_arcs.groupBy(F.expr("source_id AS contact_id")).agg(
        F.expr("count(1) AS width")
    )
    return stage_as_table(
        skew_join(
            direct_grants.where("user_id != contact_id"), out_degrees, ["contact_id"]
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "max(struct(width, contact_id AS via_id, first_id AS entry_id)) AS widest"
            )
        )
        .select("user_id", "widest.*")
    ).frame


def _enumerate_pairs(
    direct_grants: DataFrame, top_intermediaries: DataFrame, relay_arcs: DataFrame
) -> DataFrame:
    """Return the pairs with a route that bypasses the top intermediary, plus each user's self-pair.

    `routes` counts all of a pair's routes, and `is_beyond` flags whether one passes through that intermediary.
    """
    other_first_hops = direct_grants.where("user_id != contact_id").join(
        top_intermediaries.selectExpr("user_id", "via_id AS contact_id"),
        ["user_id", "contact_id"],
        "left_anti",
    )
    inherited_grants = join_second_hops(
        other_first_hops, relay_arcs, "sole_id"
    ).selectExpr(
        "user_id", "target_id AS contact_id", "first_id", "sole_id AS second_id"
    )
    routes = union_all([direct_grants, inherited_grants]).selectExpr("*", "1 AS routes")
    second_hops = relay_arcs.selectExpr(
        "source_id AS via_id",
        "target_id AS contact_id",
        "sole_id AS exit_id",
        "true AS is_beyond",
    )
    return stage_as_table(
        union_all(
            [
                routes,
                top_intermediaries.selectExpr(
                    "user_id", "user_id AS contact_id", "0 AS routes"
                ),
            ]
        )
        .groupBy("user_id", "contact_id")
        .agg(
            F.expr("sum(routes) AS routes"),
            F.expr("max(first_id) AS first_id"),
            F.expr("max(second_id) AS second_id"),
        )
        .join(top_intermediaries, "user_id", "left")
        .join(second_hops, ["via_id", "contact_id"], "left")
        .selectExpr(
            "user_id",
            "contact_id",
            "via_id",
            "is_beyond",
            "routes + if(is_beyond, 1, 0) AS routes",
            "if(is_beyond, entry_id, first_id) AS first_id",
            "if(is_beyond, exit_id, second_id) AS second_id",
        )
    ).frame


def _count_unlisted_losses(
    listed_pairs: DataFrame, top_intermediaries: DataFrame, relay_arcs: DataFrame
) -> list[DataFrame]:
    """Count the pairs that were not enumerated, per inbound and per outbound grant of the top intermediary.

    Outbound rows have no `user_id`, because each pair they count belongs to a different user.
    """
    overlapping_pairs = listed_pairs.where("is_beyond")
    overlap_count = F.expr("count(1) AS taken")
    inbound_losses = top_intermediaries.join(
        overlapping_pairs.groupBy("user_id").agg(overlap_count), "user_id", "left"
    ).selectExpr(
        "entry_id AS relationship_id", "user_id", "width - coalesce(taken, 0) AS pairs"
    )
    user_counts = top_intermediaries.groupBy(F.expr("via_id AS source_id")).agg(
        F.expr("count(1) AS visitors")
    )
    overlap_per_arc = overlapping_pairs.groupBy(
        F.expr("via_id AS source_id"), F.expr("contact_id AS target_id")
    ).agg(overlap_count)
    outbound_losses = (
        skew_join(relay_arcs, user_counts, ["source_id"])
        .join(overlap_per_arc, ["source_id", "target_id"], "left")
        .selectExpr(
            "sole_id AS relationship_id", "visitors - coalesce(taken, 0) AS pairs"
        )
    )
    return [inbound_losses.where("pairs > 0"), outbound_losses]
