"""Tests for the stored output and idempotency of batch jobs."""

from datetime import date

import pytest

from kithgate.jobs import groups, memberships
from tests.support import (
    NOON,
    TODAY,
    change,
    contacts,
    create,
    request,
    collect_sorted_rows,
    tie,
    user,
)

STORED_TABLES = (
    "contact",
    "contact_relationship",
    "membership",
    "group_contact",
    "subscription_history",
)

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def membership(
    membership_id: int, contact_id: int, owner: int | None = None, **overrides
) -> dict:
    return {
        "id": membership_id,
        "contact_id": contact_id,
        "owner_membership_id": owner,
        "membership_type_id": 1,
        "status": "New",
        **overrides,
    }


@pytest.fixture
def workplace(make_store):
    """Return a store factory where employee 2 inherits organisation 1's membership (max_related=2)."""
    base_rows = {
        "contact": [
            *contacts(1, 4, 5),
            *contacts(2, employer_id=1, organization_name="Firm"),
            *contacts(3, is_deceased=True),
        ],
        "relationship_type": [
            {"id": 1, "name_a_b": "Employee of", "always_permission_b_a": True}
        ],
        "membership_type": [
            {"id": 1, "relationship_type_id": [1], "relationship_direction": ["b_a"]}
        ],
        "membership": [membership(1, 1, max_related=2), membership(2, 2, owner=1)],
    }
    return lambda **extra_rows: make_store(**base_rows, **extra_rows)


def test_deceased_recipient_requires_but_does_not_consume_quota(workplace):
    store = workplace(contact_relationship=[tie(key, key, 1) for key in (2, 3, 4, 5)])
    memberships.inherit_memberships(store, TODAY)
    assert memberships.inherit_memberships(store, TODAY).isEmpty()
    inherited_df = store.latest().tables.membership.where("owner_membership_id = 1")
    assert collect_sorted_rows(inherited_df, "id", "contact_id", "status") == [
        (2, 2, "New"),
        (3, 3, "Deceased"),
        (4, 4, "New"),
    ]


def test_type_change_expires_inherited_membership_and_backdating_deletes_it(workplace):
    store = workplace(
        contact_relationship=[tie(1, 2, 1)],
        relationship_change=[
            change(1, "edit", 1, relationship_type_id=9, end_date=MARCH)
        ],
    )
    changes_df = store.latest().tables.relationship_change
    memberships.expire_retyped_memberships(store, changes_df)
    assert collect_sorted_rows(store.latest().tables.membership, "id", "status") == [
        (1, "New"),
        (2, "Expired"),
    ]
    memberships.revoke_backdated_memberships(store, changes_df, TODAY)
    assert collect_sorted_rows(store.latest().tables.membership, "id") == [(1,)]


def test_removal_records_opt_outs_drops_rows_and_logs_in_order(make_store):
    def make_remove_request(request_id: int, contact_id: int, **params) -> dict:
        return request(
            request_id, "group_remove", group_id=1, contact_id=contact_id, params=params
        )

    store = make_store(
        contact=contacts(1, 2, 3),
        contact_group=[{"id": 1}],
        group_contact=[
            {"id": key, "group_id": 1, "contact_id": key, "status": "Added"}
            for key in (1, 2)
        ],
        subscription_history=[{"id": 70, "group_id": 1, "contact_id": 1}],
        user_request=[
            make_remove_request(1, 3, method="Web", tracking="t"),
            make_remove_request(2, 9),
            make_remove_request(3, 2, status="Deleted"),
            make_remove_request(4, 1),
        ],
    )
    assert collect_sorted_rows(
        groups.remove_from_groups(store, store.latest().tables.user_request)
    ) == [(1, 1, 3, 1, 1)]
    version = store.latest()
    assert collect_sorted_rows(version.tables.group_contact) == [
        (1, 1, 1, "Removed"),
        (3, 1, 3, "Removed"),
    ]
    assert collect_sorted_rows(version.tables.subscription_history) == [
        (70, 1, 1, None, None, None, None),
        (71, 1, 3, NOON, "Web", "Removed", "t"),
        (72, 1, 2, NOON, "Admin", "Deleted", None),
        (73, 1, 1, NOON, "Admin", "Removed", None),
    ]
    assert collect_sorted_rows(
        version.read("group_remove_refused"), "request_id", "reason"
    ) == [(2, "unknown_contact")]


def test_repair_cascades_revocations_keeps_valid_cycles_and_is_idempotent(make_store):
    def make_membership(
        membership_id: int,
        contact_id: int,
        owner: int | None,
        status: str = "New",
        **overrides
    ) -> dict:
        fields = {
            "contact_id": contact_id,
            "owner_membership_id": owner,
            "status": status,
        }
        return {"id": membership_id, "membership_type_id": 1, **fields, **overrides}

    store = make_store(
        contact=contacts(*range(1, 10)),
        membership_type=[
            {"id": 1, "relationship_type_id": [1], "relationship_direction": ["a_b"]}
        ],
        contact_relationship=[
            tie(encoded_pair, *divmod(encoded_pair, 10))
            for encoded_pair in (23, 34, 45, 16, 69, 78, 87)
        ],
        membership=[
            *(
                make_membership(1, 1, None, max_related=1),
                make_membership(2, 2, 1),
                make_membership(3, 3, 2),
                make_membership(40, 4, 3),
                make_membership(5, 5, 40, "Expired"),
            ),
            *(make_membership(7, 7, 8), make_membership(8, 8, 7)),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            memberships.repair_inherited_memberships(store, TODAY).drop("status")
        ) == [
            ("membership_inherited", 1, 6, None, None),
            ("membership_revoked", 2, 2, 1, "no_relationship"),
            ("membership_revoked", 3, 3, 2, "owner_missing"),
            ("membership_revoked", 40, 4, 3, "owner_missing"),
        ]
    assert [
        key for (key,) in collect_sorted_rows(store.latest().tables.membership, "id")
    ] == [1, 5, 7, 8, 41]
