"""Replay group requests of all types in request order.

Most requests set a (group, contact) pair's status independently of its previous status. The exception is a sync call,
which removes a contact from unlisted groups only where the status is 'Added'. These removals are therefore derived
from the other changes by looking ahead to the contact's next call. Each change is then compared with the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.filters import lookup
from kithgate.operators.group_order import build_claims, add_latest_claims
from kithgate.operators.group_writes import DEFAULT_METHOD, DEFAULT_STATUSES
from kithgate.operators.groups import (
    GROUP_CONTACT_KEYS,
    get_stored_statuses,
    get_syncable_groups,
)
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.search import run_searches, parse_search_add_requests
from kithgate.plans.joins import union_all
from kithgate.plans.ordering import latest, with_preceding_aggregates
from kithgate.plans.staging import stage
from kithgate.sources.tables import Tables

ACTIONS = (*DEFAULT_STATUSES, "search_add", "group_sync")

MIN_REQUEST_ID = -(2**63)

_SYNC_CALL_KEY = ["batch_id", "contact_id"]
_DEFAULT_METHOD_EXPR = f"'{DEFAULT_METHOD}' AS method"


def validate_requests(
    requests: DataFrame, tables: Tables, processed: DataFrame | None = None
) -> DataFrame:
    """Deduplicate requests and add a rejection `reason` to the invalid ones.

    The reason is 'unknown_group', 'unknown_contact', or 'call_answered' if the request's sync call is in `processed`.
    """
    processed_calls = (requests.limit(0) if processed is None else processed).where(
        "action = 'group_sync'"
    )
    reason_expr = """
        CASE WHEN knows_group IS NULL AND action != 'group_sync' THEN 'unknown_group'
             WHEN knows_contact IS NULL AND action != 'search_add' THEN 'unknown_contact'
             WHEN has_acted THEN 'call_answered'
        END AS reason"""
    return (
        requests.dropDuplicates(["request_id"])
        .join(
            tables.contact_group.selectExpr("id AS group_id", "true AS knows_group"),
            "group_id",
            "left",
        )
        .join(
            tables.contact.selectExpr("id AS contact_id", "true AS knows_contact"),
            "contact_id",
            "left",
        )
        .join(
            processed_calls.selectExpr(
                "action", *_SYNC_CALL_KEY, "true AS has_acted"
            ).distinct(),
            ["action", *_SYNC_CALL_KEY],
            "left",
        )
        .select(*requests.columns, F.expr(reason_expr))
    )


def replay_requests(
    requests: DataFrame, policy: AccessPolicy, ledger: DataFrame | None
) -> tuple[DataFrame, ...]:
    """Replay deduplicated, valid requests and return the status changes to log and the new claims for `ledger`.

    Changes include `request_id`, `old_status` and `drops_row`. Only requests after a pair's latest claim can change it.
    """
    tables = policy.tables
    sync_requests = requests.where("action = 'group_sync'")
    sync_calls = stage(
        sync_requests.groupBy(*_SYNC_CALL_KEY).agg(
            F.expr("min(request_id) AS request_id"),
            F.expr("min_by(ts, request_id) AS date"),
            F.expr("bool_or(params['public_only'] <=> '1') AS public_only"),
        )
    ).frame
    groups = get_syncable_groups(tables.contact_group)
    requested_pairs = (
        sync_requests.select(*_SYNC_CALL_KEY, "group_id")
        .distinct()
        .join(sync_calls, _SYNC_CALL_KEY)
        .join(groups, "group_id")
    )
    direct_changes = _direct_status_changes(requests)
    search_matches = _match_search_requests(
        requests, policy, union_all([direct_changes, sync_calls]).select("contact_id")
    )
    additions = union_all(
        [requested_pairs.where("is_public OR NOT public_only"), search_matches]
    )
    changes = stage(
        union_all(
            [
                direct_changes,
                additions.selectExpr(
                    "request_id",
                    *GROUP_CONTACT_KEYS,
                    "date",
                    "'Added' AS status",
                    _DEFAULT_METHOD_EXPR,
                ),
            ]
        )
    ).frame

    affected_contacts = union_all([changes, sync_calls]).select("contact_id")
    stored_statuses = get_stored_statuses(
        tables.group_contact, affected_contacts
    ).selectExpr(*GROUP_CONTACT_KEYS, "status", "true AS is_stored")
    timeline = union_all([changes, stored_statuses])
    if ledger is not None:
        timeline = add_latest_claims(timeline, ledger, tables.contact_group).where(
            "NOT is_overtaken"
        )
        timeline = timeline.drop("is_overtaken")
        timeline = timeline.withColumn(
            "request_id", F.expr("coalesce(request_id, settled_at)")
        ).drop("settled_at")
    timeline = stage(
        timeline.withColumn(
            "request_id", F.expr(f"coalesce(request_id, {MIN_REQUEST_ID}L)")
        )
    ).frame

    full_timeline = stage(
        union_all([timeline, _get_sync_removals(timeline, sync_calls, groups)])
    )
    previous_status_agg = latest("struct(if(drops_row, NULL, status) AS status)")
    logged_changes = (
        with_preceding_aggregates(
            full_timeline,
            GROUP_CONTACT_KEYS,
            ["request_id"],
            previous=previous_status_agg,
        )
        .where("is_stored IS NULL AND (always_logs OR NOT previous.status <=> status)")
        .selectExpr(
            "* EXCEPT (is_stored, always_logs, previous)",
            "previous.status AS old_status",
        )
    )
    return logged_changes, build_claims(
        full_timeline.frame.where("is_stored IS NULL"), sync_calls
    )


def _direct_status_changes(requests: DataFrame) -> DataFrame:
    default_status_cases = " ".join(
        f"WHEN '{action}' THEN '{status}'"
        for action, status in DEFAULT_STATUSES.items()
    )
    return requests.where(F.col("action").isin(*DEFAULT_STATUSES)).selectExpr(
        "request_id",
        *GROUP_CONTACT_KEYS,
        "ts AS date",
        f"coalesce(params['status'], CASE action {default_status_cases} END) AS status",
        f"coalesce(params['method'], '{DEFAULT_METHOD}') AS method",
        "params['tracking'] AS tracking",
        "action != 'group_add' AS always_logs",
        "action = 'group_remove' AND params['status'] <=> 'Deleted' AS drops_row",
    )


def _match_search_requests(
    requests: DataFrame, policy: AccessPolicy, changing_contacts: DataFrame
) -> DataFrame:
    """Return each pair's first and last 'search_add' match, or all matches if the contact may be removed in between."""
    results = run_searches(
        parse_search_add_requests(requests, policy.tables.contact_group), policy
    )
    search_requests = results.requests.selectExpr(
        "request_id", "group_id", "ts AS date"
    )
    per_request_matches = results.records(changing_contacts.distinct()).join(
        search_requests, "request_id"
    )
    return (
        results.destinations()
        .join(changing_contacts, "contact_id", "left_anti")
        .unionByName(per_request_matches)
    )


def _get_sync_removals(
    timeline: DataFrame, sync_calls: DataFrame, groups: DataFrame
) -> DataFrame:
    """Derive a removal for each 'Added' status at the contact's next sync call that covers the group.

    No removal is emitted if the pair changes again by then. A call that lists the group counts as such a change.
    """
    candidates = lookup(timeline, sync_calls.select("contact_id")).join(
        groups.where("can_be_left"), "group_id"
    )
    reverse_order_exprs = ("*", "~request_id AS newest_first")
    status_intervals = with_preceding_aggregates(
        stage(candidates.selectExpr(*reverse_order_exprs)),
        GROUP_CONTACT_KEYS,
        ["newest_first"],
        until=latest("request_id"),
    )
    with_next_calls = with_preceding_aggregates(
        stage(
            union_all(
                [
                    status_intervals.where("status = 'Added'"),
                    sync_calls.selectExpr(*reverse_order_exprs, "true AS is_call"),
                ]
            )
        ),
        ["contact_id"],
        ["newest_first", "is_call", "group_id"],
        any_call=latest("if(is_call, struct(request_id, date), NULL)"),
        full_call=latest("if(NOT public_only, struct(request_id, date), NULL)"),
    )
    return (
        with_next_calls.where("is_call IS NULL")
        .selectExpr(
            *GROUP_CONTACT_KEYS,
            "until",
            "if(is_public, any_call, full_call) AS next_call",
        )
        .where("next_call IS NOT NULL AND (next_call.request_id >= until) IS NOT TRUE")
        .selectExpr(
            "next_call.*",
            *GROUP_CONTACT_KEYS,
            "'Removed' AS status",
            _DEFAULT_METHOD_EXPR,
        )
    )
