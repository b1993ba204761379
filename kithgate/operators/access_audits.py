"""Access audits: contact exposure, past and upcoming access changes, and grant graph connectivity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.dates import date_literal
from kithgate.operators import reach
from kithgate.operators.feeds import access_requests
from kithgate.operators.filters import lookup
from kithgate.operators.grants import stage_grant_graph, grant_arcs, grant_periods
from kithgate.operators.policy import AccessPolicy
from kithgate.plans.components import connected_components, strong_components
from kithgate.plans.joins import skew_join, union_all
from kithgate.plans.periods import to_date_ranges, merge_periods
from kithgate.plans.set_unions import SetUnions
from kithgate.plans.staging import stage, stage_as_table
from kithgate.plans.traversal import reach_estimates
from kithgate.sources.tables import Tables


def contact_exposure(policy: AccessPolicy) -> DataFrame:
    """Count the users who can view and the users who can edit each contact.

    Users with a global right are counted once rather than cross-joined with every contact. Users who reach a contact
    through hubs are counted using bitmaps.
    """
    global_rights = policy.rights.where("on_all")
    global_counts = global_rights.selectExpr(
        *(f"count_if(action = '{action}') AS {action}" for action in ("view", "edit")),
        *(
            f"count_if(action = '{action}' AND on_deleted) AS {action}_deleted"
            for action in ("view", "edit")
        ),
    ).first()
    # A global right does not cover the user's own deleted record, but the self-access right does.
    deleted_self_access = (
        global_rights.where("on_self AND NOT on_deleted")
        .selectExpr("action", "user_id AS contact_id")
        .join(
            policy.tables.contact.where("is_deleted IS NOT FALSE").selectExpr(
                "id AS contact_id"
            ),
            "contact_id",
        )
    )
    non_global_exposure = union_all(
        [_count_restricted_users(policy), deleted_self_access]
    ).selectExpr(
        "contact_id",
        "if(action = 'view', coalesce(users, 1), 0) AS viewers",
        "if(action = 'edit', coalesce(users, 1), 0) AS editors",
    )
    global_exposure = policy.tables.contact.selectExpr(
        "id",
        f"if(NOT is_deleted, {global_counts.view}, {global_counts.view_deleted})",
        f"if(NOT is_deleted, {global_counts.edit}, {global_counts.edit_deleted})",
    )
    return (
        non_global_exposure.union(global_exposure)
        .groupBy("contact_id")
        .agg(F.expr("sum(viewers) AS viewers"), F.expr("sum(editors) AS editors"))
    )


def compare_past_and_current_decisions(
    requests: DataFrame, policy: AccessPolicy
) -> DataFrame:
    """Evaluate each view or edit request as of both the request date and the policy date.

    The two evaluations differ only in which grants are in effect.
    """
    requests_by_date = access_requests(
        requests, "to_date(ts) AS request_day"
    ).selectExpr(
        "*",
        f"stack(2, true, request_day, false, {date_literal(policy.as_of)}) AS (is_then, day)",
    )
    decisions = stage_as_table(policy.decide_on_day(requests_by_date, "day")).frame
    past = decisions.where("is_then").selectExpr(
        "request_id", "request_day", "allowed AS allowed_then", "rule AS rule_then"
    )
    return past.join(
        decisions.where("NOT is_then").selectExpr(
            "request_id", "allowed AS allowed_now"
        ),
        "request_id",
    )


def access_outlook(
    users: DataFrame, tables: Tables, as_of: date, future_date: date
) -> DataFrame:
    """Return the contacts to which each user has 'gained' or 'lost' access between two dates, with cascading enabled.

    The traversal is limited to users who reach a grant that starts or ends between those dates.
    """
    arcs = union_all(
        grant_arcs(tables.contact_relationship, day).selectExpr(
            "source_id", "target_id", f"{is_after} AS is_after"
        )
        for day, is_after in ((as_of, False), (future_date, True))
    )
    graph = stage_grant_graph(arcs, tables.contact)
    affected_users = reach.find_affected_users(
        _diff_arcs(graph), users, graph.where("is_after"), cascade=True
    )
    users_by_snapshot = affected_users.selectExpr(
        "user_id", "explode(array(false, true)) AS is_after"
    )
    return _diff_reachable_pairs(
        reach.access_closure(users_by_snapshot, graph, ["is_after"])
    )


def access_changes_by_merge(
    users: DataFrame, before: AccessPolicy, after: AccessPolicy, survivors: DataFrame
) -> DataFrame:
    """Return the contacts 'gained' or 'lost' in each remaining user's two-hop access as a result of contact merges.

    `survivors` maps each merged `other_id` to its `survivor_id`. Reaching the survivor instead of the merged contact
    does not count as a change. The traversal is limited to users who reach a grant changed by the merges.
    """
    changed_arcs = _diff_arcs(before.graph.unionByName(after.graph))
    affected = reach.find_affected_users(
        changed_arcs, users.select("user_id"), after.graph, cascade=False
    )
    remaining = stage_as_table(
        affected.join(
            survivors.selectExpr("other_id AS user_id"), "user_id", "left_anti"
        )
    ).frame
    access_before = (
        reach.inherited_access(remaining, before.graph)
        .join(
            survivors.selectExpr("other_id AS contact_id", "survivor_id"),
            "contact_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "coalesce(survivor_id, contact_id) AS contact_id",
            "depth",
            "false AS is_after",
        )
    )
    access_after = reach.inherited_access(remaining, after.graph).selectExpr(
        "*", "true AS is_after"
    )
    return _diff_reachable_pairs(access_before.unionByName(access_after)).drop("depth")


def access_periods(users: DataFrame, tables: Tables) -> DataFrame:
    """Return the contiguous date ranges during which each user reaches each contact within two hops."""
    temporal_graph = stage_grant_graph(
        grant_periods(tables.contact_relationship), tables.contact
    )
    direct = temporal_graph.selectExpr(
        "source_id AS user_id", "target_id AS contact_id", "first_day", "last_day"
    ).join(users, "user_id", "left_semi")
    inherited = (
        reach.join_second_hops(
            direct, temporal_graph, "first_day AS opens", "last_day AS closes"
        )
        .where("first_day <= closes AND opens <= last_day")
        .selectExpr(
            "user_id",
            "target_id",
            "greatest(first_day, opens)",
            "least(last_day, closes)",
        )
    )
    return to_date_ranges(
        merge_periods(direct.union(inherited), ["user_id", "contact_id"])
    )


def find_grant_cycles(tables: Tables, as_of: date) -> DataFrame:
    """Find strongly connected components of two or more non-deleted contacts, each identified by its lowest ID."""
    members = strong_components(_arcs_between_undeleted(tables, as_of))
    cycles = members.groupBy("component").agg(
        F.expr("min(node) AS cycle_id"), F.expr("count(1) AS cycle_size")
    )
    return skew_join(members, cycles.where("cycle_size > 1"), ["component"]).selectExpr(
        "node AS contact_id", "cycle_id", "cycle_size"
    )


def access_islands(tables: Tables, as_of: date) -> DataFrame:
    """Assign each non-deleted contact to its weakly connected component (`island_id`) in the grant graph."""
    members = stage_as_table(
        tables.contact.where("NOT is_deleted")
        .selectExpr("id AS node")
        .join(
            connected_components(_arcs_between_undeleted(tables, as_of)), "node", "left"
        )
        .join(
            tables.capability.selectExpr("user_id AS node", "true AS is_user"),
            "node",
            "left",
        )
        .selectExpr("*", "if(component IS NULL, node, NULL) AS alone")
    ).frame
    component_stats = members.groupBy("component", "alone").agg(
        F.expr("min(node) AS island_id"),
        F.expr("count(1) AS island_size"),
        F.expr("count(is_user) AS island_users"),
    )
    return skew_join(members, component_stats, ["component", "alone"]).selectExpr(
        "node AS contact_id", "island_id", "island_size", "island_users"
    )


def estimate_reach_sizes(policy: AccessPolicy) -> DataFrame:
    """Count the IDs each grant holder reaches directly, and estimate the total reachable transitively."""
    out_degrees = policy.graph.groupBy(F.expr("source_id AS node")).agg(
        F.expr("count(1) AS direct")
    )
    arcs = policy.graph.select("source_id", "target_id")
    arcs_to_relays = lookup(
        arcs, policy.graph.where("relays").selectExpr("source_id AS target_id")
    )
    estimates = reach_estimates(arcs, stage(arcs_to_relays))
    return out_degrees.join(estimates, "node").selectExpr(
        "node AS contact_id", "direct", "greatest(estimate, direct) AS reach_estimate"
    )


def _arcs_between_undeleted(tables: Tables, as_of: date) -> DataFrame:
    non_deleted_ids = tables.contact.where("NOT is_deleted").select("id")
    arcs = grant_arcs(tables.contact_relationship, as_of).select(
        "source_id", "target_id"
    )
    for endpoint in arcs.columns:
        arcs = arcs.join(non_deleted_ids.toDF(endpoint), endpoint, "left_semi")
    return arcs


def _diff_arcs(combined_arcs: DataFrame) -> DataFrame:
    return combined_arcs.groupBy("source_id", "target_id").count().where("count = 1")


def _diff_reachable_pairs(reachable_pairs: DataFrame) -> DataFrame:
    """Return the user-contact pairs present in only one of the two `is_after` snapshots."""
    return (
        reachable_pairs.groupBy("user_id", "contact_id")
        .agg(
            F.expr("bool_and(is_after) AS is_new"),
            F.expr("bool_or(is_after) AS stays"),
            F.expr("min(depth) AS depth"),
        )
        .where("is_new OR NOT stays")
        .selectExpr(
            "user_id", "contact_id", "if(is_new, 'gained', 'lost') AS outcome", "depth"
        )
    )


def _count_restricted_users(policy: AccessPolicy) -> DataFrame:
    """Return partial counts of users allowed without a global right. Sum `users` by `contact_id` and `action`."""
    hubs = reach.find_relay_hubs(policy.graph)
    non_hub_access, hub_entries = policy.up_to_hubs(hubs)
    non_hub_access = non_hub_access.selectExpr(
        "user_id", "action", "contact_id", "1L AS users"
    )
    if not hubs.rows:
        return non_hub_access
    # Each hub has a second, smaller user set for its deleted contacts, limited to users allowed to access them.
    set_id_expr = "struct(hub_id, action, is_hidden) AS set_id"
    members = hub_entries.join(policy.rights, ["user_id", "action"])
    members = members.selectExpr(
        "*", "explode(array_distinct(array(false, on_deleted))) AS is_hidden"
    )
    contacts = policy.tables.contact.selectExpr(
        "id AS contact_id", "is_deleted IS NOT FALSE AS is_hidden"
    )
    hub_contacts = (
        policy.beyond_hubs(hub_entries)
        .join(contacts, "contact_id")
        .selectExpr("contact_id", "action", set_id_expr)
    )
    user_sets = SetUnions(
        hub_contacts,
        ["contact_id", "action"],
        members.selectExpr("user_id", set_id_expr),
        "user_id",
    )
    return union_all([user_sets.lacking(non_hub_access), user_sets.sizes("users")])
