"""Jobs that update group statuses. Each job publishes the statuses and their history rows together.

Each job also records the requests it has processed and skips those already processed by any of these jobs,
so reruns log no duplicates. The jobs share `group_claim` so that an older request never overwrites a newer one.
The add, remove and save jobs reject such requests as 'overtaken'; the others skip the affected group-contact pairs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators import group_replay, group_writes
from kithgate.operators.criteria_matching import find_invalid_criteria
from kithgate.operators.group_members import effective_members, saved_search_criteria
from kithgate.operators.group_order import build_claims, add_latest_claims
from kithgate.operators.groups import GROUP_CONTACT_KEYS
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.search import run_searches, parse_search_add_requests
from kithgate.plans.staging import Staged, stage
from kithgate.sources.schemas import SCHEMAS
from kithgate.sources.store import Append, Change, Merge, Store, Version
from kithgate.sources.tables import Tables

# Single status changes are recorded with their outcome. Syncs, searches and replayed requests share one table.
_PROCESSED_REQUESTS_TABLE = "group_request_answered"
_CLAIMS_TABLE = "group_claim"
_LEDGER_TABLES = [
    f"{action}_{outcome}"
    for action in group_writes.DEFAULT_STATUSES
    for outcome in ("applied", "refused")
]


def add_to_groups(store: Store, requests: DataFrame) -> DataFrame:
    """Apply 'group_add' requests in order, logging only actual changes. Return counts per batch and group."""
    version = store.latest()
    tables = version.tables
    accepted, ledger_updates = _screen_new_requests(version, requests, "group_add")
    classified = stage(group_writes.classify_additions(accepted, tables.group_contact))
    change_log = _stage_change_log(
        Staged(classified.frame.where("outcome = 'added'"), classified.rows),
        ["request_id"],
        tables,
    )
    updates = _status_updates(change_log, tables)
    version = version.publish(
        {**updates, **ledger_updates, "group_add_applied": Append(classified.frame)}
    )
    return _count_outcomes(version.read("group_add_applied"), "added", "not_added")


def remove_from_groups(store: Store, requests: DataFrame) -> DataFrame:
    """Apply 'group_remove' requests in order, logging all of them. Return counts per batch and group."""
    version = store.latest()
    tables = version.tables
    accepted, ledger_updates = _screen_new_requests(version, requests, "group_remove")
    change_log = _stage_change_log(
        stage(group_writes.classify_removals(accepted, tables.group_contact)),
        ["request_id"],
        tables,
    )
    updates = _status_updates(change_log, tables, drops_row="status = 'Deleted'")
    version = version.publish(
        {
            **updates,
            **ledger_updates,
            "group_remove_applied": Append(change_log.drop("spare_row_id")),
        }
    )
    return _count_outcomes(
        version.read("group_remove_applied"), "removed", "not_removed"
    )


def save_group_statuses(store: Store, requests: DataFrame) -> DataFrame:
    """Apply and log every 'group_save' request. Return the history, flagging the latest row per group and contact."""
    version = store.latest()
    accepted, ledger_updates = _screen_new_requests(version, requests, "group_save")
    change_log = _stage_change_log(stage(accepted), ["request_id"], version.tables)
    updates = _status_updates(change_log, version.tables)
    version = version.publish(
        {
            **updates,
            **ledger_updates,
            "group_save_applied": Append(change_log.drop("spare_row_id")),
        }
    )
    history = _flag_final_changes(version.read("group_save_applied"))
    return history.select(
        "id",
        "request_id",
        *GROUP_CONTACT_KEYS,
        "date",
        "status",
        "method",
        "tracking",
        "is_final",
    )


def sync_contact_groups(store: Store, requests: DataFrame) -> DataFrame:
    """Sync each contact's groups to their latest 'group_sync' call and return the changes.

    A call is applied only if it is newer than every call already processed for that contact.
    """
    version = store.latest()
    tables = version.tables
    new_requests, ledger_updates = _get_unprocessed_requests(
        version, requests, ["group_sync"]
    )
    if version.has(_PROCESSED_REQUESTS_TABLE):
        calls = version.read(_PROCESSED_REQUESTS_TABLE).where("action = 'group_sync'")
        latest_batches = calls.groupBy("contact_id").agg(
            F.expr("max(batch_id) AS answered_batch_id")
        )
        new_requests = new_requests.join(latest_batches, "contact_id", "left").where(
            "(batch_id <= answered_batch_id) IS NOT TRUE"
        )
    calls = stage(group_writes.get_latest_sync_calls(new_requests, tables)).frame
    target_statuses = stage(
        _drop_superseded_changes(
            group_writes.compute_sync_changes(new_requests, calls, tables), version
        )
    )
    change_log = _stage_change_log(
        Staged(
            target_statuses.frame.where("NOT old_status <=> status"),
            target_statuses.rows,
        ),
        ["date", *GROUP_CONTACT_KEYS],
        tables,
    )
    changes = {
        **_status_updates(change_log, tables),
        **ledger_updates,
        _CLAIMS_TABLE: Append(build_claims(target_statuses.frame, calls)),
    }
    report = change_log.select("contact_id", "group_id", "status", "old_status")
    return version.publish({**changes, "group_sync_report": report}).read(
        "group_sync_report"
    )


def add_search_results_to_groups(
    store: Store, requests: DataFrame, as_of: date
) -> DataFrame:
    """Add all matches of each new 'search_add' request to its group and return the changes."""
    version = store.latest()
    tables = version.tables
    new_requests, ledger_updates = _get_unprocessed_requests(
        version, requests, ["search_add"]
    )
    results = run_searches(
        parse_search_add_requests(new_requests, tables.contact_group),
        AccessPolicy(tables, as_of),
    )
    matches = stage(
        _drop_superseded_changes(
            results.destinations().selectExpr("*", "'Added' AS status"), version
        )
    ).frame
    earliest_matches = matches.groupBy(*GROUP_CONTACT_KEYS).agg(
        *(F.min_by(name, "request_id").alias(name) for name in ("request_id", "date"))
    )
    change_log = _stage_change_log(
        stage(group_writes.compute_additions(earliest_matches, tables.group_contact)),
        ["request_id", *GROUP_CONTACT_KEYS],
        tables,
    )
    changes = {
        **_status_updates(change_log, tables),
        **ledger_updates,
        _CLAIMS_TABLE: Append(build_claims(matches)),
    }
    report = change_log.select(*GROUP_CONTACT_KEYS, "request_id", "old_status")
    return version.publish({**changes, "search_add_report": report}).read(
        "search_add_report"
    )


def replay_group_requests(store: Store, requests: DataFrame, as_of: date) -> DataFrame:
    """Apply new group requests of all types in request order and return all history logged by this job.

    Rejected requests are written to `group_request_refused` with a reason. A late request does not overwrite a
    group-contact pair set by a newer one, nor do late-arriving rows of a sync call that was already applied.
    """
    version = store.latest()
    tables = version.tables
    new_requests, ledger_updates = _get_unprocessed_requests(
        version, requests, group_replay.ACTIONS
    )
    validated = stage(
        group_replay.validate_requests(
            new_requests, tables, version.read_if_any(_PROCESSED_REQUESTS_TABLE)
        )
    ).frame
    changes, claims = group_replay.replay_requests(
        validated.where("reason IS NULL"),
        AccessPolicy(tables, as_of),
        version.read_if_any(_CLAIMS_TABLE),
    )
    change_log = _stage_change_log(
        stage(changes), ["request_id", *GROUP_CONTACT_KEYS], tables
    )
    version = version.publish(
        {
            **_status_updates(change_log, tables, drops_row="drops_row"),
            **ledger_updates,
            _CLAIMS_TABLE: Append(claims),
            "group_request_refused": Append(validated.where("reason IS NOT NULL")),
            "group_request_log": Append(change_log.drop("spare_row_id")),
        }
    )
    history = _flag_final_changes(version.read("group_request_log"))
    return history.select(
        "request_id",
        *GROUP_CONTACT_KEYS,
        "date",
        "status",
        "old_status",
        "method",
        "is_final",
    )


def refresh_group_members(store: Store) -> DataFrame:
    """Overwrite `group_member` with the effective members of all groups and return it."""
    version = store.latest()
    return version.publish({"group_member": effective_members(version.tables)}).read(
        "group_member"
    )


def save_group_criteria(store: Store, group_id: int, criteria: str) -> None:
    """Save nested JSON criteria as a group's saved search, making it a smart group. Invalid criteria are rejected."""
    version = store.latest()
    groups = _with_criteria_column(version.tables.contact_group)
    is_target_group = F.col("id") == group_id
    criteria_df = groups.where(is_target_group).select(
        F.lit(criteria).alias("criteria")
    )
    if (
        criteria_df.isEmpty()
        or not find_invalid_criteria(criteria_df, version.tables).isEmpty()
    ):
        raise ValueError(
            f"there is no group {group_id}, or these criteria are faulty: {criteria}"
        )
    updated_cols = {
        "saved_criteria": F.when(is_target_group, criteria).otherwise(
            F.col("saved_criteria")
        ),
        "saved_search_id": F.coalesce(
            "saved_search_id", F.when(is_target_group, F.col("id"))
        ),
    }
    version.publish({"contact_group": groups.withColumns(updated_cols)})


def convert_saved_searches(store: Store) -> None:
    """Backfill missing `saved_criteria` from each smart group's search form. Group membership is unchanged."""
    version = store.latest()
    groups = _with_criteria_column(version.tables.contact_group)
    backfilled_criteria = F.coalesce("saved_criteria", saved_search_criteria())
    version.publish(
        {"contact_group": groups.withColumn("saved_criteria", backfilled_criteria)}
    )


def _with_criteria_column(groups: DataFrame) -> DataFrame:
    return (
        groups
        if "saved_criteria" in groups.columns
        else groups.selectExpr("*", "string(NULL) AS saved_criteria")
    )


def _drop_superseded_changes(changes: DataFrame, version: Version) -> DataFrame:
    with_claims = add_latest_claims(
        changes, version.read_if_any(_CLAIMS_TABLE), version.tables.contact_group
    )
    return with_claims.where("NOT is_overtaken").select(*changes.columns)


def _screen_new_requests(
    version: Version, requests: DataFrame, action: str
) -> tuple[DataFrame, dict[str, Change]]:
    """Validate new requests. Return the accepted ones and the changes recording their claims and any rejections."""
    new_requests = version.unrecorded(
        requests,
        "request_id",
        _PROCESSED_REQUESTS_TABLE,
        f"{action}_applied",
        f"{action}_refused",
    )
    parsed = group_writes.parse_status_requests(new_requests, action, version.tables)
    with_claims = add_latest_claims(
        parsed, version.read_if_any(_CLAIMS_TABLE), version.tables.contact_group
    )
    reason = F.expr("nvl(reason, if(is_overtaken, 'overtaken', NULL))")
    validated = stage(
        with_claims.withColumn("reason", reason).select(*parsed.columns)
    ).frame
    accepted = validated.where("reason IS NULL").drop("reason")
    rejected = validated.where("reason IS NOT NULL")
    return accepted, {
        f"{action}_refused": Append(rejected.drop("is_smart")),
        _CLAIMS_TABLE: Append(build_claims(accepted)),
    }


def _get_unprocessed_requests(
    version: Version, requests: DataFrame, actions: Sequence[str]
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the unprocessed requests for the given actions and the change that marks them as processed."""
    new_requests = version.unrecorded(
        requests.where(F.col("action").isin(*actions)),
        "request_id",
        _PROCESSED_REQUESTS_TABLE,
        *_LEDGER_TABLES,
    )
    return new_requests, {
        _PROCESSED_REQUESTS_TABLE: Append(
            new_requests.select(
                "request_id", "action", "batch_id", "contact_id"
            ).distinct()
        )
    }


def _stage_change_log(
    changes: Staged, order_by: Sequence[str], tables: Tables
) -> DataFrame:
    return stage(group_writes.assign_history_ids(changes, order_by, tables)).frame


def _status_updates(
    change_log: DataFrame, tables: Tables, drops_row: str = "false"
) -> dict[str, Change]:
    """Build the status merge and history append. Logged statuses are never null, so null marks a row for deletion."""
    final_statuses = group_writes.get_final_statuses(
        change_log.withColumn("status", F.expr(f"if({drops_row}, NULL, status)")),
        tables.group_contact,
    )
    deletes = None if drops_row == "false" else final_statuses.where("status IS NULL")
    return {
        "group_contact": Merge(
            GROUP_CONTACT_KEYS, final_statuses.where("status IS NOT NULL"), deletes
        ),
        "subscription_history": Append(
            change_log.select(*SCHEMAS["subscription_history"]), by_day="date"
        ),
    }


def _flag_final_changes(change_log: DataFrame) -> DataFrame:
    latest_ids = (
        change_log.groupBy(*GROUP_CONTACT_KEYS)
        .agg(F.expr("max(id) AS id"))
        .selectExpr("id", "true AS is_final")
    )
    return change_log.join(latest_ids, "id", "left").fillna(False, ["is_final"])


def _count_outcomes(applied: DataFrame, *outcomes: str) -> DataFrame:
    return applied.groupBy("batch_id", "group_id").agg(
        F.expr("count(1) AS total"),
        *(F.expr(f"count_if(outcome = '{name}') AS {name}") for name in outcomes),
    )
