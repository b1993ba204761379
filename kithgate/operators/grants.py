"""Build a directed graph of grants from relationship permission flags.

A relationship with an a_b flag grants A access to B, and one with a b_a flag grants B access to A. Flags
ending in _v grant view-only access. Access is transitive only through existing, non-deleted contacts.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.contacts import unordered_pair_keys
from kithgate.functions.dates import is_live
from kithgate.plans.periods import to_day_numbers, merge_periods
from kithgate.plans.staging import stage_as_table
from kithgate.sources.schemas import PERMISSION_FLAGS


def granting_relationships(relationships: DataFrame) -> DataFrame:
    """Return the relationships that have any permission flag set."""
    return relationships.where(" OR ".join(PERMISSION_FLAGS))


def explode_grants(relationships: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per relationship and grant direction, regardless of dates or active status."""
    return (
        granting_relationships(relationships)
        .selectExpr("*", "contact_id_a = contact_id_b AS is_loop")
        .selectExpr(
            "id AS relationship_id",
            """stack(2,
                contact_id_a, contact_id_b, is_permission_a_b OR is_loop AND is_permission_b_a,
                    is_permission_a_b OR is_permission_a_b_v OR is_loop,
                contact_id_b, contact_id_a, is_permission_b_a,
                    (is_permission_b_a OR is_permission_b_a_v) AND NOT is_loop
            ) AS (source_id, target_id, can_edit, can_view)""",
            *extra_columns,
        )
        .where("can_view")
        .selectExpr(
            "relationship_id",
            "source_id",
            "target_id",
            "can_edit IS TRUE AS can_edit",
            *extra_columns,
        )
    )


def grant_arcs(relationships: DataFrame, as_of: date) -> DataFrame:
    """Return the grants in effect on `as_of`, with one edge per source and target.

    `relationships` counts the underlying relationships and `relationship_id` is their lowest id.
    """
    return (
        explode_grants(relationships.where(is_live(as_of)))
        .groupBy("source_id", "target_id")
        .agg(
            F.expr("bool_or(can_edit) AS can_edit"),
            F.expr("count(1) AS relationships"),
            F.expr("min(relationship_id) AS relationship_id"),
        )
    )


def grant_periods(relationships: DataFrame) -> DataFrame:
    """Return all grant periods, with one row per source, target, `can_edit` and contiguous date range."""
    day_ranges = to_day_numbers(relationships.where("is_active"))
    periods = merge_periods(
        explode_grants(day_ranges, "first_day", "last_day"),
        ["source_id", "target_id", "can_edit"],
    )
    return periods.drop("period_number")


def stage_grant_graph(edges: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add `relays`, true for edges that can extend a grant chain, and stage the result for repeated joins.

    Any edge can start a chain, but only an edge from a non-deleted contact can extend one.
    """
    return stage_as_table(add_relay_flag(edges, contacts)).frame


def add_relay_flag(edges: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add `relays`, true for edges whose source contact exists and is not deleted; see `stage_grant_graph`."""
    sources = contacts.where("NOT is_deleted").selectExpr(
        "id AS source_id", "true AS relays"
    )
    return edges.join(sources, "source_id", "left").withColumn(
        "relays", F.expr("relays IS TRUE")
    )


def explode_by_permission(graph: DataFrame) -> DataFrame:
    """Return a view row for each edge, plus a row with `is_edit` set for each edit grant."""
    return graph.selectExpr(
        "*", "explode(array_distinct(array(false, can_edit))) AS is_edit"
    )


def grant_transition_dates(relationships: DataFrame) -> DataFrame:
    """Return the start date and the day after the end date, as `due`, of each grant between `low_id` and `high_id`."""
    active_grants = granting_relationships(relationships.where("is_active"))
    return active_grants.selectExpr(
        "explode(array(start_date, end_date + 1)) AS due", *unordered_pair_keys()
    ).dropna()
