"""Tests for streaming queries that restart between batches and receive late or duplicate rows."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from kithgate.operators.row_security import secure
from kithgate.sources.store import Version
from kithgate.streaming import access, subscriptions
from kithgate.streaming.batches import Inbox
from tests.support import (
    NOON,
    TODAY,
    change,
    contacts,
    create,
    create_df,
    request,
    collect_sorted_rows,
    user,
    write_rows,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a new Parquet file to the stream's input directory."""

    def add_file(table: str, *rows: dict) -> Inbox:
        write_rows(tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet", table, rows)
        return Inbox(str(tmp_path))

    return add_file


def make_event(event_id: int, status: str, date: datetime | None = NOON) -> dict:
    return {
        "id": event_id,
        "group_id": 1,
        "contact_id": 1,
        "date": date,
        "status": status,
    }


def test_late_event_does_not_overwrite_newer_status(make_store, deliver):
    store = make_store()
    for event in (make_event(2, "Removed"), make_event(1, "Added")):
        subscriptions.track_statuses(
            store, deliver("subscription_history", event)
        ).awaitTermination()
    assert collect_sorted_rows(
        store.latest().read("subscription_status"), "history_id", "status"
    ) == [(2, "Removed")]


def test_configures_state_store_without_changing_session_conf(
    spark, make_store, deliver
):
    original_conf = spark.conf.getAll
    source = replace(
        deliver("subscription_history", make_event(1, "Added")), state_partitions=3
    )
    query = subscriptions.track_statuses(make_store(), source)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("stops_after_publishing", [False, True])
def test_batch_replay_is_idempotent(
    make_store, deliver, monkeypatch, stops_after_publishing
):
    store = make_store()
    original_publish = Version.publish

    def fail_publish(*args):
        if stops_after_publishing:
            original_publish(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Version, "publish", fail_publish)
        source = deliver(
            "subscription_history",
            make_event(1, "Added"),
            make_event(2, "Added", date=None),
        )
        subscriptions.count_daily(store, source).awaitTermination()

    source = deliver(
        "subscription_history", make_event(1, "Added"), make_event(3, "Deleted")
    )
    subscriptions.count_daily(store, source).awaitTermination()
    assert collect_sorted_rows(store.latest().read("daily_subscription")) == [
        (1, NOON.date(), 1, 1, 0)
    ]
    assert collect_sorted_rows(store.latest().read("subscription_reject"), "id") == [
        (2,)
    ]


def test_denials_accumulate_across_batches(make_store, deliver):
    store = make_store(contact=contacts(1, 2), capability=[user(1, "view_self")])

    def process_batch(*requests: tuple[int, int | None]) -> list[tuple]:
        source = deliver(
            "user_request",
            *(
                request(key, "view", user_id=1, contact_id=target)
                for key, target in requests
            ),
        )
        access.alert_on_denials(store, source, TODAY, threshold=3).awaitTermination()
        return collect_sorted_rows(store.latest().read("denial_alert"))

    assert process_batch((1, 2), (2, 1), (3, None)) == []
    assert process_batch((1, 2), (4, 2)) == [(1, NOON, 4, 3, 1)]
    assert store.latest().read("decision_log").count() == 4


def test_row_security_applies_to_streaming_dataframe(spark, deliver):
    source = deliver(
        "contact_record",
        *({"id": key, "record_type": "case", "contact_id": key} for key in (1, 2)),
    )
    visible_df = create_df(spark, "user_id bigint, contact_id bigint", [(7, 1), (8, 1)])
    secured_df = secure(
        source.stream(spark, "contact_record"), ["contact_id"], visible_df
    )
    secured_df.writeStream.trigger(availableNow=True).start(
        format="memory", queryName="secured"
    ).awaitTermination()
    assert collect_sorted_rows(spark.table("secured"), "user_id", "id") == [
        (7, 1),
        (8, 1),
    ]
