"""Tests that compare parallel replay of group requests with a sequential reference implementation."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from kithgate.jobs import groups
from kithgate.queries.common import create_temp_store
from tests.support import (
    NOON,
    TODAY,
    contacts,
    request,
    collect_sorted_rows,
    user,
    write_source,
)

GROUPS = {
    1: {"is_active": True, "is_hidden": False, "visibility": "Public"},
    2: {"is_active": True, "is_hidden": False, "visibility": None},
    3: {
        "is_active": True,
        "is_hidden": False,
        "visibility": "Public",
        "saved_search_id": 1,
    },
    4: {"is_active": False, "is_hidden": False, "visibility": "Public"},
}
TAGS = {1: "a", 2: "a", 3: "b", 4: "b", 5: "a"}
INITIAL_GROUP_CONTACTS = [
    (1, 1, "Added"),
    (1, 1, "Removed"),
    (2, 1, "Added"),
    (2, 2, "Added"),
    (1, 3, None),
    (3, 3, "Added"),
]


def random_requests(count: int) -> list[dict]:
    rng, requests = Random(5), []
    for request_id in range(count):
        action = rng.choice(
            [
                "group_add",
                "group_remove",
                "group_save",
                "search_add",
                "group_sync",
                "group_sync",
            ]
        )
        params = {
            "status": rng.choice([None, None, "Added", "Pending", "Deleted"]),
            "method": rng.choice([None, "Web"]),
            "tag": rng.choice("ab"),
            "public_only": rng.choice(["0", "0", "1"]),
        }
        targets = {
            "group_id": rng.choice([1, 1, 2, 2, 3, 4, None]),
            "contact_id": rng.choice([1, 2, 3, 4, 9]),
        }
        details = {
            "batch_id": request_id // 25,
            "ts": NOON - timedelta(minutes=request_id),
            "user_id": 1,
            "params": params,
        }
        requests.append(request(request_id, action, **targets, **details))
    return requests


def apply_requests_sequentially(requests: list[dict]) -> tuple[list[tuple], dict]:
    """Apply requests in order and return the change log and the final status of each (group, contact) pair."""
    statuses = {
        (group_id, contact_id): status
        for group_id, contact_id, status in INITIAL_GROUP_CONTACTS
    }
    change_log = []

    def upsert_status(
        req: dict, pair: tuple, status: str, method: str = "Admin", force: bool = False
    ) -> None:
        if force or statuses.get(pair) != status:
            change_log.append(
                (
                    req["request_id"],
                    *pair,
                    req["ts"],
                    status,
                    statuses.get(pair),
                    method,
                )
            )
            statuses[pair] = status

    for req in requests:
        action, group_id, contact_id, params = (
            req[name] for name in ("action", "group_id", "contact_id", "params")
        )
        if action == "group_sync":
            sync_batch = [
                row
                for row in requests
                if all(
                    row[name] == req[name]
                    for name in ("action", "batch_id", "contact_id")
                )
            ]
            public_only = any(row["params"]["public_only"] == "1" for row in sync_batch)
            for key, group in (
                GROUPS.items() if req is sync_batch[0] and contact_id in TAGS else ()
            ):
                if (
                    not group["is_active"]
                    or public_only
                    and group["visibility"] is None
                ):
                    continue
                if any(row["group_id"] == key for row in sync_batch):
                    upsert_status(req, (key, contact_id), "Added")
                elif (
                    statuses.get((key, contact_id)) == "Added"
                    and "saved_search_id" not in group
                ):
                    upsert_status(req, (key, contact_id), "Removed")
        elif action == "search_add":
            for key in (
                key
                for key, tag in TAGS.items()
                if tag == params["tag"] and group_id in GROUPS
            ):
                upsert_status(req, (group_id, key), "Added")
        elif group_id in GROUPS and contact_id in TAGS:
            status = params["status"] or (
                "Removed" if action == "group_remove" else "Added"
            )
            upsert_status(
                req,
                (group_id, contact_id),
                status,
                params["method"] or "Admin",
                force=action != "group_add",
            )
            if (action, status) == ("group_remove", "Deleted"):
                del statuses[group_id, contact_id]
    return change_log, statuses


@pytest.fixture(scope="session")
def group_source(spark, tmp_path_factory):
    requests = random_requests(300)
    rows = {
        "contact": [contacts(key, tags=[tag])[0] for key, tag in TAGS.items()],
        "capability": [user(1, "view_all")],
        "contact_group": [{"id": key, **values} for key, values in GROUPS.items()],
        "group_contact": [
            {"id": key, **dict(zip(("group_id", "contact_id", "status"), row))}
            for key, row in enumerate(INITIAL_GROUP_CONTACTS)
        ],
        "subscription_history": [{"id": 70, "group_id": 1, "contact_id": 1}],
        "user_request": [*reversed(requests), *requests[:20]],
    }
    return write_source(tmp_path_factory.mktemp("groups"), rows)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("session", "deliveries"), [("small", [150, 300, 300]), ("large", [300])]
)
def test_replay_matches_sequential_processing(
    sessions, group_source, session, deliveries
):
    change_log, statuses = apply_requests_sequentially(random_requests(300))
    latest_by_pair = {entry[1:3]: entry for entry in change_log}
    store = create_temp_store(sessions[session], group_source)
    requests_df = store.latest().tables.user_request
    for end in deliveries:
        history_df = groups.replay_group_requests(
            store, requests_df.where(f"request_id < {end}"), TODAY
        )
    assert Counter(map(tuple, history_df.collect())) == Counter(
        (*entry, latest_by_pair[entry[1:3]] is entry) for entry in change_log
    )
    final_tables = store.latest().tables
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            final_tables.group_contact, "group_id", "contact_id", "status"
        )
    } == statuses
    assert collect_sorted_rows(
        final_tables.subscription_history.where("id > 70"), "id", "date"
    ) == [(history_id, entry[3]) for history_id, entry in enumerate(change_log, 71)]


def test_late_request_does_not_override_newer_opt_out(make_store):
    pair = {"group_id": 1, "contact_id": 1}
    store = make_store(
        contact=contacts(1),
        contact_group=[{"id": 1}],
        user_request=[
            request(1, "group_add", **pair),
            request(2, "group_remove", **pair),
            request(3, "group_add"),
        ],
    )
    requests_df = store.latest().tables.user_request
    groups.replay_group_requests(store, requests_df.where("request_id = 2"), TODAY)
    assert collect_sorted_rows(
        groups.replay_group_requests(store, requests_df, TODAY), "request_id", "status"
    ) == [(2, "Removed")]
    assert collect_sorted_rows(
        store.latest().read("group_request_refused"), "request_id", "reason"
    ) == [(3, "unknown_group")]
