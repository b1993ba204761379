"""Update contacts' group membership statuses.

Each operator converts requests into status changes: rows of `group_id`, `contact_id`, `status`, `date`,
`method` and `tracking`. `assign_history_ids` and `get_final_statuses` then produce the rows to write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.feeds import distinct_requests
from kithgate.operators.groups import (
    GROUP_CONTACT_KEYS,
    get_stored_statuses,
    get_syncable_groups,
)
from kithgate.plans.joins import skew_join
from kithgate.plans.ordering import (
    max_value_subquery,
    latest,
    with_preceding_aggregates,
    with_row_number,
)
from kithgate.plans.staging import Staged, stage
from kithgate.sources.tables import Tables

DEFAULT_METHOD = "Admin"

# Default status per action, used when the request does not specify one.
DEFAULT_STATUSES = {
    "group_add": "Added",
    "group_remove": "Removed",
    "group_save": "Added",
}


def parse_status_requests(
    requests: DataFrame, action: str, tables: Tables
) -> DataFrame:
    """Deduplicate the requests for one action and parse them into status changes.

    Rejected requests get the `reason` 'unknown_group' or 'unknown_contact'. Inactive groups and
    deleted contacts are accepted.
    """
    parsed_requests = distinct_requests(
        requests,
        [action],
        "batch_id",
        *GROUP_CONTACT_KEYS,
        "ts AS date",
        f"coalesce(params['status'], '{DEFAULT_STATUSES[action]}') AS status",
        f"coalesce(params['method'], '{DEFAULT_METHOD}') AS method",
        "params['tracking'] AS tracking",
    )
    groups = tables.contact_group.selectExpr(
        "id AS group_id", "saved_search_id IS NOT NULL AS is_smart"
    )
    return (
        parsed_requests.join(groups, "group_id", "left")
        .join(
            tables.contact.selectExpr("id AS contact_id", "true AS is_known"),
            "contact_id",
            "left",
        )
        .selectExpr(
            *parsed_requests.columns,
            "is_smart",
            """CASE WHEN is_smart IS NULL THEN 'unknown_group'
                    WHEN is_known IS NULL THEN 'unknown_contact'
               END AS reason""",
        )
    )


def classify_additions(requests: DataFrame, group_contact: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'not_added' if the pair already has the status at that point, otherwise 'added'."""
    return _with_previous_row(requests, group_contact, "false").selectExpr(
        *requests.columns,
        "if(row_before.status <=> status, 'not_added', 'added') AS outcome",
    )


def classify_removals(requests: DataFrame, group_contact: DataFrame) -> DataFrame:
    """Add an `outcome` column to removal requests: 'deleted', 'removed' or 'not_removed'.

    The status 'Deleted' drops the pair's row. Any other status is written even for a non-member, as an opt-out,
    and counts as removed if the pair has a row at that point or the group is a smart group.
    """
    outcome_expr = """
        CASE WHEN status = 'Deleted' THEN 'deleted'
             WHEN NOT row_before.is_dropped OR is_smart THEN 'removed'
             ELSE 'not_removed'
        END AS outcome"""
    return _with_previous_row(requests, group_contact, "status = 'Deleted'").selectExpr(
        *requests.columns, outcome_expr
    )


def get_latest_sync_calls(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return each existing contact's latest 'group_sync' call with its `date`, first `request_id` and `public_only`."""
    agg_exprs = {
        "public_only": "bool_or(params['public_only'] <=> '1')",
        "date": "max(ts)",
        "request_id": "min(request_id)",
    }
    return (
        requests.where("action = 'group_sync'")
        .groupBy("contact_id", "batch_id")
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()))
        .groupBy("contact_id")
        .agg(
            *(
                F.expr(f"max_by({name}, batch_id) AS {name}")
                for name in ("batch_id", *agg_exprs)
            )
        )
        .join(tables.contact.selectExpr("id AS contact_id"), "contact_id", "left_semi")
    )


def compute_sync_changes(
    requests: DataFrame, sync_calls: DataFrame, tables: Tables
) -> DataFrame:
    """Compute the statuses set by `sync_calls`, a subset of the output of `get_latest_sync_calls`.

    Adds `old_status`, which may equal the new status for a requested group. Only active groups are affected,
    and only public ones if the call sets `public_only`. Contacts are never removed from smart or hidden
    groups, since forms do not show them.
    """
    sync_requests = requests.where("action = 'group_sync'")
    requested_pairs = (
        sync_requests.join(sync_calls, ["contact_id", "batch_id"], "left_semi")
        .selectExpr(*GROUP_CONTACT_KEYS, "true AS is_wanted")
        .distinct()
    )
    stored_statuses = get_stored_statuses(
        tables.group_contact, sync_calls.select("contact_id")
    ).selectExpr(*GROUP_CONTACT_KEYS, "status AS old_status")
    return (
        requested_pairs.join(stored_statuses, GROUP_CONTACT_KEYS, "full")
        .join(get_syncable_groups(tables.contact_group), "group_id")
        .where("is_wanted OR old_status = 'Added' AND can_be_left")
        .join(sync_calls, "contact_id")
        .where("is_public OR NOT public_only")
        .selectExpr(
            "request_id",
            *GROUP_CONTACT_KEYS,
            "if(is_wanted, 'Added', 'Removed') AS status",
            "old_status",
            "date",
        )
        .transform(_with_default_method)
    )


def compute_additions(
    requested_pairs: DataFrame, group_contact: DataFrame
) -> DataFrame:
    """Return an 'Added' change, with `old_status`, for each distinct, dated pair that is not already 'Added'."""
    return (
        requested_pairs.join(
            get_stored_statuses(group_contact).selectExpr(
                *GROUP_CONTACT_KEYS, "status AS old_status"
            ),
            GROUP_CONTACT_KEYS,
            "left",
        )
        .where("NOT old_status <=> 'Added'")
        .selectExpr("*", "'Added' AS status")
        .transform(_with_default_method)
    )


def assign_history_ids(
    changes: Staged, order_by: Sequence[str], tables: Tables
) -> DataFrame:
    """Assign consecutive history ids, ordered by `order_by` and starting after the highest stored id.

    `spare_row_id` is an unused group_contact id, for changes that need to insert a row for their pair.
    """
    return (
        with_row_number(changes, [], order_by, "rank")
        .withColumns(
            {
                "id": F.col("rank") + max_value_subquery(tables.subscription_history),
                "spare_row_id": F.col("rank")
                + max_value_subquery(tables.group_contact),
            }
        )
        .drop("rank")
    )


def get_final_statuses(
    logged_changes: DataFrame, group_contact: DataFrame
) -> DataFrame:
    """Return each changed pair's group_contact row after its latest logged change. Existing rows keep their id."""
    latest_changes = logged_changes.groupBy(*GROUP_CONTACT_KEYS).agg(
        F.expr("max_by(status, id) AS new_status"),
        F.expr("min(spare_row_id) AS new_id"),
    )
    return (
        latest_changes.join(
            get_stored_statuses(
                group_contact, logged_changes.select(*GROUP_CONTACT_KEYS)
            ),
            GROUP_CONTACT_KEYS,
            "left",
        )
        .withColumns(
            {"id": F.expr("coalesce(id, new_id)"), "status": F.col("new_status")}
        )
        .select(*group_contact.columns)
    )


def _with_previous_row(
    requests: DataFrame, group_contact: DataFrame, delete_condition: str
) -> DataFrame:
    """Add `row_before`: the pair's row after the previous request, falling back to the stored row, then to null."""
    stored_rows = get_stored_statuses(
        group_contact, requests.select(*GROUP_CONTACT_KEYS)
    ).selectExpr(*GROUP_CONTACT_KEYS, "(status, false AS is_dropped) AS stored_row")
    previous_row_agg = latest(f"struct(status, {delete_condition} AS is_dropped)")
    with_previous = with_preceding_aggregates(
        stage(skew_join(requests, stored_rows, GROUP_CONTACT_KEYS, "left")),
        GROUP_CONTACT_KEYS,
        ["request_id"],
        previous=previous_row_agg,
    )
    return with_previous.selectExpr("*", "coalesce(previous, stored_row) AS row_before")


def _with_default_method(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "*", f"'{DEFAULT_METHOD}' AS method", "string(NULL) AS tracking"
    )
