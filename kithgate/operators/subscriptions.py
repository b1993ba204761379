"""Subscription history analytics. Write order is determined by history id, not by date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.dates import date_literal
from kithgate.operators.filters import lookup
from kithgate.operators.groups import GROUP_CONTACT_KEYS, get_stored_statuses
from kithgate.plans.joins import union_all
from kithgate.plans.ordering import latest, with_preceding_aggregates
from kithgate.plans.staging import stage
from kithgate.sources.tables import Tables


def get_latest_events(history: DataFrame) -> DataFrame:
    """Return the history row with the highest id per group and contact. Supports streaming in update mode."""
    latest_event = F.expr(
        "max_by(struct(id AS history_id, status, method, date), id) AS last"
    )
    return (
        history.groupBy(*GROUP_CONTACT_KEYS)
        .agg(latest_event)
        .select(*GROUP_CONTACT_KEYS, "last.*")
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count `added`, `removed` and `pending` events per group and day. Expects deduplicated, dated history rows."""
    event_type_sql = """
        CASE WHEN status = 'Added' THEN 'added'
             WHEN status IN ('Removed', 'Deleted') THEN 'removed'
             ELSE 'pending'
        END"""
    return events.groupBy("group_id", F.expr("to_date(date) AS event_day")).agg(
        *(
            F.expr(f"count_if({event_type_sql} = '{name}') AS {name}")
            for name in ("added", "removed", "pending")
        )
    )


def find_state_drift(tables: Tables) -> DataFrame:
    """Return the group-contact pairs whose stored status does not match their history.

    `finding` is 'no_history', 'no_row' or 'status_differs'.
    """
    logged_statuses = tables.subscription_history.groupBy(*GROUP_CONTACT_KEYS).agg(
        F.expr("max_by(status, id) AS logged_status"), F.expr("max(id) AS history_id")
    )
    finding_sql = """
        CASE WHEN history_id IS NULL THEN 'no_history'
             WHEN id IS NULL THEN if(logged_status <=> 'Deleted', NULL, 'no_row')
             WHEN NOT status <=> logged_status THEN 'status_differs'
        END AS finding"""
    return (
        get_stored_statuses(tables.group_contact)
        .join(logged_statuses, GROUP_CONTACT_KEYS, "full")
        .selectExpr(
            *GROUP_CONTACT_KEYS,
            finding_sql,
            "status AS stored_status",
            "logged_status",
            "history_id",
        )
        .where("finding IS NOT NULL")
    )


def compute_month_end_sizes(
    tables: Tables, first_month: date, num_months: int
) -> DataFrame:
    """Return each group's month-end `members` count and the number `gained` and `lost` during the month.

    History is aggregated to one row per group, contact and month, so no window exceeds `num_months` + 1 rows.
    Sizes are a running sum of membership changes, which avoids generating a row per member per month.
    """
    month_offset_sql = (
        f"(year(date) - {first_month.year}) * 12 + month(date) - {first_month.month}"
    )
    window_spec = "PARTITION BY group_id, contact_id ORDER BY month"
    changes = (
        tables.subscription_history.where("date IS NOT NULL")
        .selectExpr("*", f"greatest({month_offset_sql}, -1) AS month")
        .where(f"month < {num_months:d}")
        .groupBy(*GROUP_CONTACT_KEYS, "month")
        .agg(
            F.expr("max(id) AS id"),
            F.expr("max_by(status <=> 'Added', id) AS is_added"),
        )
        .selectExpr("*", f"max_by(is_added, id) OVER ({window_spec}) AS is_member")
        .selectExpr("*", f"lag(is_member, 1, false) OVER ({window_spec}) AS was_member")
        .where("is_member != was_member")
        .select("group_id", "month", "is_member")
    )
    calendar = tables.contact_group.selectExpr(
        "id AS group_id", f"explode(sequence(0, {num_months - 1:d})) AS month"
    )
    return (
        union_all(
            [
                changes.join(
                    tables.contact_group.selectExpr("id AS group_id"), "group_id"
                ),
                calendar,
            ]
        )
        .groupBy("group_id", "month")
        .agg(
            F.expr("count_if(is_member) AS gained"),
            F.expr("count_if(NOT is_member) AS lost"),
        )
        .selectExpr(
            "*",
            "sum(gained - lost) OVER (PARTITION BY group_id ORDER BY month) AS members",
        )
        .where("month >= 0")
        .selectExpr(
            "group_id",
            f"add_months({date_literal(first_month.replace(day=1))}, month) AS month_start",
            "members",
            "gained",
            "lost",
        )
    )


def mailings_without_consent(tables: Tables) -> DataFrame:
    """Return the mailings whose recipient did not have status 'Added' in the group at send time.

    This is an as-of join: mailings are unioned with dated history rows and sorted per group and contact,
    and each mailing is matched to the latest preceding history row.
    """
    mailings = (
        tables.contact_record.where("record_type = 'mailing'")
        .selectExpr(*GROUP_CONTACT_KEYS, "ts AS date", "true AS is_mailing", "id")
        .dropna()
        .distinct()
    )
    history = lookup(
        tables.subscription_history.where("date IS NOT NULL"),
        mailings.select(*GROUP_CONTACT_KEYS),
    ).selectExpr(*GROUP_CONTACT_KEYS, "date", "false AS is_mailing", "id", "status")
    latest_event = latest(
        "if(is_mailing, NULL, struct(id AS history_id, status AS status_then, date AS status_since))"
    )
    timeline = stage(union_all([mailings, history.distinct()]))
    return (
        with_preceding_aggregates(
            timeline,
            GROUP_CONTACT_KEYS,
            ["date", "is_mailing", "id"],
            governing=latest_event,
        )
        .where("is_mailing AND NOT governing.status_then <=> 'Added'")
        .selectExpr("id AS record_id", "contact_id", "group_id", "governing.*")
    )


def get_finished_subscriptions(history: DataFrame) -> DataFrame:
    """Return one row per finished subscription, with its duration in whole `seconds`.

    A subscription runs from the first of consecutive 'Added' rows to the next 'Removed' or 'Deleted' row.
    Subscriptions whose end date precedes their start date are excluded.
    """
    events = stage(
        history.where("date IS NOT NULL AND status IN ('Added', 'Removed', 'Deleted')")
        .selectExpr(*GROUP_CONTACT_KEYS, "id", "date", "status = 'Added' AS joins")
        .distinct()
    )
    # Sessionize by the preceding removal: each session has one subscription's 'Added' rows and its closing removal.
    return (
        with_preceding_aggregates(
            events,
            GROUP_CONTACT_KEYS,
            ["id"],
            last_departure=latest("if(joins, NULL, id)"),
        )
        .groupBy(*GROUP_CONTACT_KEYS, "last_departure")
        .agg(
            F.expr("min_by(date, id) FILTER (WHERE joins) AS began"),
            F.expr("max(date) FILTER (WHERE NOT joins) AS ended"),
        )
        .where("ended >= began")
        .selectExpr(*GROUP_CONTACT_KEYS, "bigint(ended - began) AS seconds")
    )
