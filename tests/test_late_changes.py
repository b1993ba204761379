"""Tests that revocations and opt-outs are not lost when data arrives late or out of order."""

from datetime import timedelta
from random import Random

import pytest

from kithgate.jobs import groups
from kithgate.queries.common import create_temp_store
from kithgate.streaming.batches import Inbox
from kithgate.streaming.deadline import audit_deliveries, follow_changes_within
from tests.support import (
    NOON,
    TODAY,
    change,
    contacts,
    request,
    collect_sorted_rows,
    tie,
    user,
    write_rows,
    write_source,
)

GROUP_JOBS = {
    "group_add": groups.add_to_groups,
    "group_remove": groups.remove_from_groups,
    "group_save": groups.save_group_statuses,
    "group_sync": groups.sync_contact_groups,
    "search_add": lambda store, requests_df: groups.add_search_results_to_groups(
        store, requests_df, TODAY
    ),
    "replay": lambda store, requests_df: groups.replay_group_requests(
        store, requests_df, TODAY
    ),
}


@pytest.fixture(scope="session")
def granted_then_revoked(spark, tmp_path_factory):
    rows = {
        "contact": contacts(1, 2),
        "relationship_type": [{"id": 1}],
        "contact_relationship": [tie(1, 1, 2)],
        "relationship_change": [
            change(1, "edit", 1, is_permission_a_b=True, description="late"),
            change(2, "edit", 1, is_permission_a_b=False),
        ],
    }
    return write_source(tmp_path_factory.mktemp("revoked"), rows)


@pytest.fixture(scope="session")
def joined_then_left(spark, tmp_path_factory):
    """Write group requests: 1 to 4 add a contact via different actions, 5 and 6 remove them, and 7 re-adds them."""
    actions = [
        "group_add",
        "group_save",
        "group_sync",
        "search_add",
        "group_remove",
        "group_sync",
        "group_add",
    ]
    rows = {
        "contact": contacts(1),
        "capability": [user(1, "view_all")],
        "contact_group": [{"id": 1, "is_active": True, "is_hidden": False}],
        "user_request": [
            request(
                request_id,
                action,
                batch_id=request_id,
                user_id=1,
                contact_id=1,
                group_id=None if request_id == 6 else 1,
            )
            for request_id, action in enumerate(actions, 1)
        ],
    }
    return write_source(tmp_path_factory.mktemp("left"), rows)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("runs", "is_member"),
    [
        ([("group_remove", 5), ("replay", 1)], False),
        (
            [("replay", 5), ("group_add", 1), ("group_save", 2), ("group_sync", 3)],
            False,
        ),
        ([("group_remove", 5), ("search_add", 4)], False),
        ([("group_sync", 6), ("group_add", 1), ("replay", 4)], False),
        (
            [
                ("group_add", 1),
                ("group_add", 7),
                ("group_remove", 5),
                ("group_sync", 6),
            ],
            True,
        ),
    ],
)
def test_older_group_request_does_not_override_newer_request(
    spark, joined_then_left, runs, is_member
):
    store = create_temp_store(spark, joined_then_left)
    for job_name, request_id in runs:
        GROUP_JOBS[job_name](
            store,
            store.latest().tables.user_request.where(f"request_id = {request_id}"),
        )
    assert (
        store.latest().tables.group_contact.where("status = 'Added'").count()
        == is_member
    )


def test_watermark_bounds_state_and_late_changes_are_retained(make_store, tmp_path):
    store = make_store(contact_relationship=[tie(1, 1, 2, "a_b"), tie(2, 1, 3, "a_b")])

    def make_edit(
        change_id: int, offset_hours: float, relationship_id: int = 2, **values
    ) -> dict:
        return {
            **change(change_id, "edit", relationship_id, **values),
            "ts": NOON + timedelta(hours=offset_hours),
        }

    def process_batch(file_index: int, *changes: dict) -> int:
        write_rows(tmp_path / f"{file_index}.parquet", "relationship_change", changes)
        query = follow_changes_within(
            store, Inbox(str(tmp_path), state_partitions=1), timedelta(hours=10)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    revocation = make_edit(50, -10, 1, is_active=False)
    initial_edits = [make_edit(change_id, 0) for change_id in range(1, 41)]
    assert (
        process_batch(0, *initial_edits, initial_edits[0], make_edit(41, -500_000))
        == 41
    )
    process_batch(
        1,
        initial_edits[0],
        revocation,
        make_edit(51, -9.999),
        make_edit(52, -11, description="harmless"),
        make_edit(53, 100),
    )
    assert process_batch(2, initial_edits[0], make_edit(54, 100)) == 2

    version = store.latest()
    assert collect_sorted_rows(version.read("change_delivery_counts")) == [
        *((0, "accepted", 41), (1, "accepted", 2), (1, "late", 2)),
        *((1, "repeated", 1), (2, "accepted", 1), (2, "late", 1)),
    ]
    assert collect_sorted_rows(
        version.read("change_late"), "change_id", "is_active"
    ) == [(1, None), (50, False), (52, None)]
    assert collect_sorted_rows(
        audit_deliveries(store, TODAY).where("leaves_access"), "change_id", "id"
    ) == [(50, 1)]
