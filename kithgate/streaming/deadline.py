"""Change feed processing with bounded state, at the cost of a limit on event lateness.

The other streams retain state indefinitely and accept arbitrarily late events. This one sets a watermark and evicts
a change from state once any duplicate of it would be late anyway. Spark silently drops late rows, and a lost
revocation would leave access in place. Each micro-batch therefore also gets the raw events and saves the late ones.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithgate.functions.dates import is_live
from kithgate.jobs.intake import patch_relationships
from kithgate.operators.filters import lookup
from kithgate.operators.grants import explode_grants
from kithgate.plans.joins import skew_join, union_all
from kithgate.plans.staging import stage
from kithgate.sources.schemas import SCHEMAS
from kithgate.sources.store import Append, Change, Store, Version
from kithgate.streaming.batches import Inbox, publish_batches

# Key in `Version.marks` for the batch count and the maximum event time seen so far.
PROGRESS_TABLE = "change_deadline_progress"

# Defer state eviction to the next batch with data, since a no-data batch would also commit a version.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Timestamps have no time zone, and Spark's initial watermark is 1970. Use year 1 as the epoch so nothing starts late.
_TS_MICROSECONDS_SQL = (
    "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', ts)"
)


def follow_changes_within(
    store: Store, inbox: Inbox, lateness: timedelta
) -> StreamingQuery:
    """Apply on-time change events to `contact_relationship` using bounded state.

    An event is 'late' if its `ts` is at least `lateness` behind the maximum from earlier batches. Otherwise it is
    'repeated' if it is a duplicate and 'accepted' if not. `change_delivery` logs each outcome by `batch`,
    `change_delivery_counts` aggregates the outcomes, and `change_late` stores the full late events.
    """
    lateness_us = lateness // timedelta(microseconds=1)
    columns = list(SCHEMAS["relationship_change"])

    def build_changes(batch_df: DataFrame, version: Version) -> dict[str, Change]:
        progress = version.marks.get(PROGRESS_TABLE, {"batches": 0, "newest": None})
        is_late = (
            "false"
            if progress["newest"] is None
            else f"{_TS_MICROSECONDS_SQL} <= {progress['newest'] - lateness_us}"
        )
        outcome_sql = f"CASE WHEN {is_late} THEN 'late' WHEN is_first THEN 'accepted' ELSE 'repeated' END AS outcome"
        events_df = (
            batch_df.where("is_first IS NULL")
            .select(*columns)
            .dropDuplicates(["change_id"])
        )
        flagged_df = events_df.join(
            batch_df.where("is_first").select("change_id", "is_first"),
            "change_id",
            "left",
        )
        classified = stage(
            flagged_df.selectExpr(
                *columns, f"{progress['batches']} AS batch", outcome_sql
            ),
            newest=f"max({_TS_MICROSECONDS_SQL})",
        )
        if classified.rows:
            max_event_time = max(classified.observed["newest"], progress["newest"] or 0)
            version.publish(
                {},
                {
                    PROGRESS_TABLE: {
                        "batches": progress["batches"] + 1,
                        "newest": max_event_time,
                    }
                },
            )
        counts_df = classified.frame.groupBy("batch", "outcome").agg(
            F.expr("count(1) AS deliveries")
        )
        return {
            **patch_relationships(
                classified.frame.where("outcome = 'accepted'"), version
            ),
            "change_delivery": Append(
                classified.frame.select("change_id", "batch", "id", "outcome")
            ),
            "change_delivery_counts": Append(counts_df),
            "change_late": Append(
                classified.frame.where("outcome = 'late'").drop("outcome")
            ),
        }

    raw_df = inbox.stream(store.spark, "relationship_change")
    first_seen_df = (
        raw_df.selectExpr(
            "change_id", f"timestamp_micros({_TS_MICROSECONDS_SQL}) AS at"
        )
        .withWatermark("at", f"{lateness_us // 1000 + 1} milliseconds")
        .dropDuplicatesWithinWatermark(["change_id"])
        .selectExpr("change_id", "true AS is_first")
    )
    combined_df = union_all([raw_df, first_seen_df])
    return publish_batches(
        combined_df,
        store,
        inbox,
        "change_deadline",
        build_changes,
        settings=_NO_EMPTY_BATCHES,
    )


def audit_deliveries(store: Store, as_of: date) -> DataFrame:
    """Rebuild and return `delivery_audit`, which lists every delivered event with a `leaves_access` flag.

    The flag is true for a late event whose relationship grants access on `as_of` that it would not grant had every
    change been accepted. Passing `change_late` to `upsert_relationships` revokes all such access.
    """
    version = store.latest()
    late_df = version.read("change_late")
    actual_df = lookup(version.tables.contact_relationship, late_df.select("id"))
    expected_df = patch_relationships(late_df, version)["contact_relationship"].upserts
    grants_df, expected_grants_df = (
        explode_grants(df.where(is_live(as_of))).drop("can_edit")
        for df in (actual_df, expected_df)
    )
    leaks_df = grants_df.subtract(expected_grants_df).selectExpr(
        "relationship_id AS id", "'late' AS outcome", "true AS leaves_access"
    )
    audit_df = skew_join(
        version.read("change_delivery"), leaks_df.distinct(), ["id", "outcome"], "left"
    )
    return version.publish(
        {"delivery_audit": audit_df.fillna(False, ["leaves_access"])}
    ).read("delivery_audit")
