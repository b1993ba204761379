"""Access control on streams of records and requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithgate.jobs.access import stored_audiences
from kithgate.operators.filters import lookup
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.rights import ACTIONS
from kithgate.operators.row_security import secure
from kithgate.plans.staging import stage
from kithgate.sources.store import Append, Change, Merge, Store, Version
from kithgate.streaming.batches import Inbox, publish_batches

DENIALS_PER_ALERT = 10

_HOURLY_KEYS = ["user_id", "hour_start"]


def deliver_records(store: Store, inbox: Inbox, access: Store) -> StreamingQuery:
    """Append each record to `record_delivery` once per restricted user who can view its contact.

    Each micro-batch reloads the audiences from the `access` store, or `visible_contact` if that is newer, so
    revocations take effect without a restart.
    """

    def build_changes(batch_df: DataFrame, version: Version) -> dict[str, Change]:
        access_version = access.latest()
        if audiences := stored_audiences(access_version):
            return {
                "record_delivery": Append(audiences.secure(batch_df, ["contact_id"]))
            }
        visible_df = stage(
            lookup(
                access_version.read("visible_contact"), batch_df.select("contact_id")
            )
        ).frame
        return {"record_delivery": Append(secure(batch_df, ["contact_id"], visible_df))}

    records_df = (
        inbox.stream(store.spark, "contact_record")
        .where("contact_id IS NOT NULL")
        .selectExpr("id AS record_id", "contact_id", "record_type", "ts")
        .dropDuplicates(["record_id"])
    )
    return publish_batches(records_df, store, inbox, "record_delivery", build_changes)


def alert_on_denials(
    store: Store, inbox: Inbox, as_of: date, threshold: int = DENIALS_PER_ALERT
) -> StreamingQuery:
    """Log each request's access decision to `decision_log` and upsert `denial_alert` per user and clock hour.

    Requests are evaluated against the table snapshot taken when the stream starts.
    """
    policy = AccessPolicy(store.latest().tables, as_of).prepared()

    def build_changes(batch_df: DataFrame, version: Version) -> dict[str, Change]:
        staged_decisions = stage(
            policy.decide(batch_df), first_day="to_date(min(hour_start))"
        )
        decisions_df = staged_decisions.frame
        if version.has("decision_log") and staged_decisions.rows:
            log_df = version.read(
                "decision_log", since=staged_decisions.observed["first_day"]
            )
            decisions_df = decisions_df.unionByName(
                log_df.join(
                    batch_df.select(*_HOURLY_KEYS).distinct(), _HOURLY_KEYS, "left_semi"
                )
            )
        hourly_counts_df = decisions_df.groupBy(*_HOURLY_KEYS).agg(
            F.expr("count(1) AS requests"),
            F.expr("count_if(NOT allowed) AS denied"),
            F.expr("count(DISTINCT if(allowed, NULL, contact_id)) AS denied_contacts"),
        )
        return {
            "decision_log": Append(staged_decisions.frame, by_day="hour_start"),
            "denial_alert": Merge(
                _HOURLY_KEYS, hourly_counts_df.where(f"denied >= {threshold:d}")
            ),
        }

    requests_df = (
        inbox.stream(store.spark, "user_request")
        .where(f"action IN {ACTIONS} AND user_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "user_id",
            "contact_id",
            "action",
            "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start",
        )
        .dropDuplicates(["request_id"])
    )
    return publish_batches(requests_df, store, inbox, "denial_alert", build_changes)
