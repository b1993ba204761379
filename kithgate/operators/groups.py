"""Query contacts' group memberships from the stored statuses and the subscription history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.filters import lookup
from kithgate.sources.tables import Tables

# The visibility of groups that are not shown to the public.
PRIVATE_VISIBILITY = "User and User Admin Only"

IS_PUBLIC = f"(visibility != '{PRIVATE_VISIBILITY}') IS TRUE"

GROUP_CONTACT_KEYS = ["group_id", "contact_id"]


def get_stored_statuses(
    group_contact: DataFrame, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest stored row per (group, contact) pair, optionally restricted to `filter_keys`.

    The table does not enforce uniqueness, so rows are deduplicated by keeping the highest id.
    """
    rows = group_contact if filter_keys is None else lookup(group_contact, filter_keys)
    latest_value_aggs = [
        F.expr(f"max_by(`{name}`, id) AS `{name}`")
        for name in rows.columns
        if name not in GROUP_CONTACT_KEYS
    ]
    return rows.groupBy(*GROUP_CONTACT_KEYS).agg(*latest_value_aggs)


def get_active_groups(
    groups: DataFrame,
    *,
    public_only: bool = False,
    hidden: bool = True,
    smart: bool = True,
) -> DataFrame:
    """Return active groups keyed by `group_id`, optionally excluding private, hidden or smart groups."""
    conditions = ["is_active"]
    if public_only:
        conditions.append(IS_PUBLIC)
    if not hidden:
        conditions.append("NOT is_hidden")
    if not smart:
        conditions.append("saved_search_id IS NULL")
    return groups.where(" AND ".join(conditions)).withColumnRenamed("id", "group_id")


def get_syncable_groups(groups: DataFrame) -> DataFrame:
    """Return the groups that sync calls apply to, with `is_public` and `can_be_left` flags.

    `can_be_left` is true if omitting the group from a call removes the contact from it.
    """
    return get_active_groups(groups).selectExpr(
        "group_id",
        f"{IS_PUBLIC} AS is_public",
        "saved_search_id IS NULL AND NOT is_hidden AS can_be_left",
    )


def list_groups(tables: Tables, public_only: bool = False) -> DataFrame:
    """List the active groups in which each contact has a row of any status, with their `position` ordered by name.

    Each contact appears once per group, so no window partition is larger than the group table.
    """
    groups = get_active_groups(
        tables.contact_group, public_only=public_only
    ).selectExpr(
        "group_id", "title", f"{IS_PUBLIC} AS is_public", "lower(name) AS sort_key"
    )
    return (
        tables.group_contact.select(*GROUP_CONTACT_KEYS)
        .distinct()
        .join(groups, "group_id")
        .selectExpr(
            "contact_id",
            "group_id",
            "title",
            "is_public",
            "row_number() OVER (PARTITION BY contact_id ORDER BY sort_key, group_id) AS position",
        )
    )


def get_group_details(
    tables: Tables,
    *,
    public_only: bool = False,
    hidden: bool = False,
    smart: bool = False,
) -> DataFrame:
    """Return each stored status with the date and method of the pair's latest history row.

    These populate the `in_`, `out_` or `pending_` columns, depending on the stored status. For removed
    contacts, `date_added` is the date of the last logged 'Added'.
    """
    groups = get_active_groups(
        tables.contact_group, public_only=public_only, hidden=hidden, smart=smart
    )
    history = (
        tables.subscription_history.join(groups, "group_id", "left_semi")
        .groupBy(*GROUP_CONTACT_KEYS)
        .agg(
            F.expr("max(struct(date, id, method)) AS latest"),
            F.expr("max_by(date, id) FILTER (WHERE status = 'Added') AS last_added"),
        )
    )
    status_prefix_expr = "CASE status WHEN 'Added' THEN 'in' WHEN 'Removed' THEN 'out' ELSE 'pending' END"
    return (
        get_stored_statuses(tables.group_contact)
        .join(history, GROUP_CONTACT_KEYS, "left")
        .join(groups.select("group_id", "title"), "group_id")
        .selectExpr(
            "contact_id",
            "group_id",
            "title",
            "status",
            *(
                f"if({status_prefix_expr} = '{prefix}', latest.{field}, NULL) AS {prefix}_{field}"
                for prefix in ("in", "out", "pending")
                for field in ("date", "method")
            ),
            "if(status = 'Removed', last_added, NULL) AS date_added",
        )
    )


def summarize_groups(tables: Tables, max_groups: int = 3) -> DataFrame:
    """Return each contact's `group_count` and first `max_groups` `group_ids` by title.

    Smart and hidden groups are excluded.
    """
    groups = get_active_groups(tables.contact_group, hidden=False, smart=False)
    summaries = (
        tables.group_contact.where("status = 'Added'")
        .select(*GROUP_CONTACT_KEYS)
        .distinct()
        .join(groups.selectExpr("group_id", "lower(title) AS sort_key"), "group_id")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY contact_id ORDER BY sort_key, group_id) AS place",
        )
        .groupBy("contact_id")
        .agg(
            F.expr("count(1) AS group_count"),
            F.expr(
                f"sort_array(collect_list((place, group_id)) FILTER (WHERE place <= {max_groups:d})).group_id AS group_ids"
            ),
        )
    )
    return (
        tables.contact.selectExpr("id AS contact_id")
        .join(summaries, "contact_id", "left")
        .fillna(0)
    )


def get_subscription_details(tables: Tables, method: str | None = "Email") -> DataFrame:
    """Join each stored status to the pair's latest history row for `method`, dropping unmatched pairs.

    If `method` is None, all history rows are considered and every stored status is kept.
    """
    history = tables.subscription_history
    if method is not None:
        history = history.where(F.col("method") == method)
    latest_history = history.groupBy(*GROUP_CONTACT_KEYS).agg(
        F.expr(
            "max_by(struct(id AS history_id, status AS history_status, date, tracking), id) AS logged"
        )
    )
    joined = get_stored_statuses(tables.group_contact).join(
        latest_history, GROUP_CONTACT_KEYS, "left" if method is None else "inner"
    )
    return joined.select(*GROUP_CONTACT_KEYS, "status", "logged.*")
