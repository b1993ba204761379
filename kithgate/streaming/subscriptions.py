"""Streaming aggregations over subscription history events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithgate.operators.groups import GROUP_CONTACT_KEYS
from kithgate.operators.subscriptions import count_daily_events, get_latest_events
from kithgate.sources.store import Append, Change, Merge, Store, Version
from kithgate.streaming.batches import Inbox, publish_batches

_DAILY_KEYS = ["group_id", "event_day"]


def track_statuses(store: Store, inbox: Inbox) -> StreamingQuery:
    """Upsert the highest-ID event per group and contact into `subscription_status`, regardless of arrival order."""
    latest_events_df = get_latest_events(
        inbox.stream(store.spark, "subscription_history")
    )
    return publish_batches(
        latest_events_df,
        store,
        inbox,
        "subscription_status",
        lambda batch_df, version: {
            "subscription_status": Merge(GROUP_CONTACT_KEYS, batch_df)
        },
        output_mode="update",
    )


def count_daily(store: Store, inbox: Inbox) -> StreamingQuery:
    """Maintain `daily_subscription` counts per group and day. Events with a null date go to `subscription_reject`."""
    events = inbox.stream(store.spark, "subscription_history").dropDuplicates(["id"])
    return publish_batches(
        events, store, inbox, "daily_subscription", _build_daily_count_changes
    )


def _build_daily_count_changes(
    events: DataFrame, version: Version
) -> dict[str, Change]:
    counts_df = count_daily_events(events.where("date IS NOT NULL"))
    if version.has("daily_subscription"):
        existing_counts_df = version.read("daily_subscription").join(
            counts_df, _DAILY_KEYS, "left_semi"
        )
        sum_exprs = [
            F.expr(f"sum({name}) AS {name}")
            for name in counts_df.columns
            if name not in _DAILY_KEYS
        ]
        counts_df = (
            counts_df.unionByName(existing_counts_df)
            .groupBy(*_DAILY_KEYS)
            .agg(*sum_exprs)
        )
    return {
        "daily_subscription": Merge(_DAILY_KEYS, counts_df),
        "subscription_reject": Append(events.where("date IS NULL")),
    }
