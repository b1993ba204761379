"""Test queries on small tables against hand-computed results, covering nulls, self-loops, ties and date boundaries."""

from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pytest

from tests.statements import QUERIES
from tests.support import (
    NOON,
    TODAY,
    change,
    contacts,
    request,
    tie,
    user,
    write_source,
)

YESTERDAY = TODAY - timedelta(days=1)
TOMORROW = TODAY + timedelta(days=1)
QUARTER_END = date(2024, 10, 1)


@dataclass(frozen=True)
class Example:
    """Input tables and expected rows for a query, with an optional filter and projection applied to its result."""

    tables: dict
    expected: list[tuple]
    columns: tuple[str, ...] = ("*",)
    where: str = "true"


def make_group_contact(
    row_id: int, group_id: int, contact_id: int, status: str | None, **fields
) -> dict:
    return {
        "id": row_id,
        "group_id": group_id,
        "contact_id": contact_id,
        "status": status,
        **fields,
    }


def group(group_id: int, **fields) -> dict:
    return {"id": group_id, "is_active": True, "is_hidden": False, **fields}


def membership(
    membership_id: int, contact_id: int, owner: int | None, status: str | None, **fields
) -> dict:
    base_fields = {
        "contact_id": contact_id,
        "owner_membership_id": owner,
        "membership_type_id": 1,
        "status": status,
    }
    return {"id": membership_id, **base_fields, **fields}


def record(
    record_id: int, record_type: str, contact_id: int | None = None, **fields
) -> dict:
    return {
        "id": record_id,
        "record_type": record_type,
        "contact_id": contact_id,
        **fields,
    }


def view(request_id: int, contact_id: int | None, user_id: int = 1) -> dict:
    return request(request_id, "view", user_id=user_id, contact_id=contact_id)


LISTING_TABLES = {
    "contact": [
        *contacts(1, sort_name="One", employer_id=2, organization_name="Firm"),
        *contacts(
            2,
            display_name="firm",
            addresses=[
                {"city": "Other"},
                {"is_primary": True, "city": "First"},
                {"is_primary": True, "city": "Next"},
            ],
            emails=[{"is_primary": False, "email": "spare"}],
        ),
        *contacts(3, is_deleted=None, employer_id=9),
    ],
    "relationship_type": [
        {
            "id": 1,
            "name_a_b": "Employee of",
            "label_a_b": "works for",
            "label_b_a": "employs",
        }
    ],
    "contact_relationship": [
        tie(1, 1, 2, "a_b", "a_b_v", "b_a_v", start_date=TODAY, end_date=TODAY),
        tie(2, 1, 1, "b_a", end_date=YESTERDAY),
        tie(3, 3, 1, is_active=None),
        tie(4, 3, 2, is_active=False),
        tie(5, 1, 2, relationship_type_id=9),
    ],
}

CONTACT_TYPE_TABLES = {
    "contact": [
        *contacts(1, contact_sub_type=["Staff", "Staff"]),
        *contacts(2, contact_type="Organization"),
        *contacts(3, contact_type="Organization", is_deleted=True),
        *contacts(4, contact_type=None),
    ],
    "relationship_type": [
        {
            "id": 1,
            "contact_type_a": "",
            "contact_sub_type_a": "Staff",
            "contact_type_b": "Organization",
        }
    ],
    "contact_relationship": [
        tie(1, 1, 2, case_id=7, start_date=TODAY),
        tie(2, 1, 3, case_id=8),
        tie(3, 4, 4),
        tie(4, 9, 1, relationship_type_id=9),
    ],
    "contact_record": [record(7, "case"), record(7, "case"), record(8, "activity")],
    "user_request": [
        request(key, "list", contact_id=contact_id)
        for key, contact_id in enumerate([2, 4, 4, 9, None])
    ],
    "relationship_change": [
        change(1, "edit", 2, contact_id_b=2),
        change(2, "edit", 2, contact_id_b=2, start_date=None),
        change(3, "edit", 1, contact_id_a=None),
        change(4, "edit", 1, contact_id_b=4),
        change(5, "edit", 99, contact_id_a=1),
    ],
}

INHERITANCE_TABLES = {
    "relationship_type": [
        {"id": 1},
        {"id": 2, "name_a_b": "Spouse of", "name_b_a": "Spouse of"},
    ],
    "membership_type": [
        {
            "id": 1,
            "relationship_type_id": [1, 1, 2, 3],
            "relationship_direction": ["b_a", "b_a", "a_b"],
        },
        {"id": 2, "relationship_type_id": [2], "relationship_direction": ["b_a"]},
    ],
    "contact_relationship": [
        tie(1, 2, 1, end_date=TODAY),
        tie(2, 3, 1, start_date=TOMORROW),
        tie(3, 1, 1),
        tie(4, 2, 4, relationship_type_id=2),
        tie(5, 5, 1, end_date=YESTERDAY),
    ],
    "membership": [
        membership(1, 1, None, "Pending", max_related=1),
        membership(2, 2, 1, "New"),
        membership(3, 3, 1, "Grace"),
        membership(4, 4, 2, "Pending"),
        membership(5, 5, 5, None),
        membership(6, 6, 5, "New"),
        membership(7, 7, 99, "New"),
    ],
}

GROUP_TABLES = {
    "contact": [
        *contacts(1, 2, 3, tags=["vip"]),
        *contacts(4, tags=["vip"], is_deleted=True),
        *contacts(5),
    ],
    "contact_group": [
        group(1, title="b", parent_id=2),
        group(2, title="B", parent_id=1),
        group(3, title=None, parent_id=99),
        group(4, title="a", is_active=False),
        group(5, saved_search_id=1, saved_search={"tag": "vip", "city": ""}),
    ],
    "group_contact": [
        *(make_group_contact(key, key, 5, "Added") for key in (1, 2, 3, 4, 5)),
        make_group_contact(6, 5, 1, "Added"),
        make_group_contact(7, 5, 2, "Removed"),
        make_group_contact(8, 5, 3, "Pending"),
        make_group_contact(9, 1, 3, "Added"),
        make_group_contact(10, 1, 4, "Added"),
    ],
    "user_request": [
        request(key, "group_add", group_id=group_id, contact_id=contact_id)
        for key, (group_id, contact_id) in enumerate(
            [(5, 3), (5, 2), (1, 4), (4, 5), (2, 3), (None, 1), (1, 5)]
        )
    ],
}

HISTORY_TABLES = {
    "contact_group": [group(1)],
    "group_contact": [
        make_group_contact(1, 1, 1, "Added"),
        make_group_contact(2, 1, 2, None),
        make_group_contact(3, 1, 5, "Added"),
    ],
    "subscription_history": [
        make_group_contact(1, 1, 1, "Added", date=datetime(2020, 1, 1)),
        make_group_contact(2, 1, 1, "Added", date=datetime(2024, 6, 1)),
        make_group_contact(3, 1, 1, "Removed", date=datetime(2024, 6, 1)),
        make_group_contact(4, 1, 2, "Added", date=datetime(2024, 5, 31, 23, 59, 59)),
        make_group_contact(5, 1, 2, None, date=None),
        make_group_contact(6, 1, 3, "Deleted", date=None),
        make_group_contact(7, 1, 4, "Pending", date=NOON),
    ],
    "contact_record": [
        record(1, "mailing", 1, group_id=1, ts=datetime(2024, 5, 31)),
        record(2, "mailing", 1, group_id=1, ts=datetime(2024, 6, 1)),
        record(3, "mailing", 2, group_id=1, ts=NOON),
        record(4, "mailing", 3, group_id=1, ts=NOON),
        record(5, "mailing", 3, group_id=1, ts=None),
    ],
}

SEARCH_TABLES = {
    "contact": [
        contacts(key, sort_name=name)[0]
        for key, name in enumerate([None, " ", " zed", "Zoe", "éva"], 1)
    ],
    "capability": [user(1, "view_all")],
    "user_request": [
        request(1, "search", user_id=1),
        request(2, "search", user_id=None),
    ],
    "membership": [membership(1, 2, None, "New", start_date=date(2024, 1, 1))],
    "contact_record": [
        *[record(1, "case", 1, ts=datetime(2024, 6, 30, 23, 59))] * 2,
        record(2, "case", 1, ts=datetime(2024, 7, 1)),
        record(3, "case", 1, ts=None),
        record(4, "mailing", 1, ts=NOON, status="Delivered"),
        record(5, "mailing", 1, ts=NOON, status="Opened"),
    ],
}

EXAMPLES = {
    "access_scope": Example(
        {
            "capability": [
                user(1, "view_all", "edit_assigned"),
                user(2, "view_assigned"),
                user(3, "edit_self"),
            ]
        },
        [
            (1, 1, "assigned"),
            (1, 5, "all"),
            (2, 1, "none"),
            (2, 5, "assigned"),
            (3, 1, "none"),
            (3, 5, "none"),
        ],
        where="operation_code IN (1, 5)",
    ),
    "related_candidates": Example(
        {
            "contact": [*contacts(1, 2, 3, 5, 6, 7, 8), *contacts(4, is_deleted=True)],
            "capability": [user(1), user(8, "access_deleted")],
            "contact_relationship": [
                tie(1, 1, 2, "a_b", end_date=TODAY),
                tie(2, 3, 2, "b_a"),
                *(tie(3, 1, 4, "a_b"), tie(4, 8, 4, "a_b"), tie(5, 4, 5, "a_b")),
                *(tie(6, 1, 6, "a_b_v"), tie(7, 3, 7, "a_b")),
            ],
            "user_request": [
                *(view(key, key) for key in range(1, 8)),
                view(8, 5, user_id=8),
                view(9, None),
            ],
        },
        [(1, 2, 1), (1, 3, 2), (8, 5, 2)],
    ),
    "relationship_actions": Example(
        {
            "contact": contacts(1, 2, 3),
            "capability": [user(1, "view_all", "edit_self")],
            "relationship_type": [{"id": 1}],
            "contact_relationship": [
                tie(1, 2, 1, end_date=TODAY, case_id=7),
                tie(2, 1, 2, end_date=YESTERDAY, case_id=8),
                tie(3, 1, 2, is_active=False),
                tie(4, 1, 2, is_active=None),
                tie(5, 2, 2, case_id=7),
            ],
            "user_request": [request(1, "list", user_id=1, contact_id=2)],
        },
        [
            (1, 2, 1, True, True, False, True),
            (1, 2, 2, True, False, False, False),
            (1, 2, 3, True, False, True, False),
            (1, 2, 4, True, False, False, False),
            (1, 2, 5, False, False, False, True),
        ],
    ),
    "access_outlook": Example(
        {
            "contact": contacts(1, 2, 3, 4, 5, 6),
            "capability": [user(1), user(6)],
            "contact_relationship": [
                tie(1, 1, 2, "a_b"),
                tie(2, 2, 3, "a_b_v", end_date=QUARTER_END - timedelta(days=1)),
                tie(3, 2, 4, "a_b", start_date=QUARTER_END),
                tie(4, 1, 5, "a_b", end_date=TODAY),
                tie(5, 4, 5, "a_b"),
                tie(6, 6, 5, "a_b", end_date=QUARTER_END),
            ],
        },
        [(1, 3, "lost", 2), (1, 4, "gained", 2)],
    ),
    "access_periods": Example(
        {
            "contact": contacts(2),
            "capability": [user(1)],
            "contact_relationship": [
                tie(1, 1, 2, "a_b", end_date=YESTERDAY),
                tie(2, 2, 1, "b_a_v", start_date=TODAY, end_date=TODAY),
                tie(3, 1, 2, "a_b", start_date=QUARTER_END),
                tie(4, 2, 3, "a_b", start_date=TODAY, end_date=TOMORROW),
                tie(5, 1, 4, "a_b", start_date=TODAY, end_date=YESTERDAY),
            ],
        },
        [(1, 2, 1, None, TODAY), (1, 2, 2, QUARTER_END, None), (1, 3, 1, TODAY, TODAY)],
    ),
    "access_at_request_time": Example(
        {
            "contact": contacts(1, 2, 3),
            "capability": [user(1, "view_assigned")],
            "contact_relationship": [
                tie(1, 1, 2, "a_b", end_date=NOON.date()),
                tie(2, 1, 3, "a_b", start_date=TODAY),
            ],
            "user_request": [view(1, 2), view(2, 3), view(3, None)],
        },
        [
            (1, True, "assigned", False),
            (2, False, "none", True),
            (3, False, "unknown", False),
        ],
        columns=("request_id", "allowed_then", "rule_then", "allowed_now"),
    ),
    "merge_access_changes": Example(
        {
            "contact": [*contacts(1, 2, 3, 4, 5, 6), *contacts(7, is_deleted=True)],
            "capability": [user(1), user(2), user(5)],
            "contact_relationship": [
                tie(a, a, b, "a_b") for a, b in ((1, 2), (3, 4), (5, 6), (6, 1))
            ],
            "user_request": [
                request(key, "merge", contact_id=key + 1, other_id=key)
                for key in (2, 6)
            ],
        },
        [(1, 4, "gained"), (5, 1, "lost")],
    ),
    "legacy_access_audit": Example(
        {
            "contact": contacts(1, 2, 3),
            "capability": [user(1, "view_assigned")],
            "contact_relationship": [
                tie(1, 1, 2, "a_b_v", end_date=YESTERDAY),
                tie(2, 3, 3, "a_b"),
            ],
            "user_request": [
                view(5, 2),
                view(4, 2),
                view(4, 2),
                view(6, 3),
                view(7, 9),
            ],
        },
        [
            ("view", "extended", "none", "leak", 2, 1, 1, 4),
            ("view", "direct", "none", "leak", 1, 1, 1, 6),
        ],
    ),
    "legacy_edit_leaks": Example(
        {
            "contact": contacts(1, 2, 3, 4, 5),
            "capability": [
                user(1, "edit_assigned"),
                user(2, "view_assigned"),
                user(3, "edit_assigned"),
            ],
            "contact_relationship": [
                *(tie(1, 1, 2, "a_b"), tie(2, 2, 3, "a_b_v"), tie(3, 3, 4, "a_b")),
                *(tie(4, 2, 5, "a_b_v"), tie(5, 5, 1, "b_a")),
            ],
        },
        [(1, 3), (1, 4)],
    ),
    "legacy_list_audit": Example(
        {
            "contact": contacts(1, 2, 3, 4, 5),
            "capability": [user(1, "edit_assigned")],
            "contact_relationship": [
                tie(1, 2, 1, "b_a"),
                tie(2, 1, 3, "a_b"),
                tie(3, 5, 4, "a_b", end_date=YESTERDAY),
            ],
            "user_request": [view(key, key) for key in (2, 3, 4, 5)],
        },
        [
            (1, "self", "leak"),
            (2, "own_link", "agreed"),
            (3, "none", "lockout"),
            (4, "other_link", "leak"),
        ],
        columns=("contact_id", "legacy_rule", "verdict"),
    ),
    "secure_records_from_cache": Example(
        {
            "contact": [*contacts(1, 2, 3, 4), *contacts(5, is_deleted=True)],
            "capability": [
                user(1, "edit_assigned"),
                user(2, "view_assigned", "access_deleted"),
                user(3, "view_all"),
            ],
            "contact_relationship": [
                tie(1, 1, 4, "a_b", end_date=date(2024, 4, 1)),
                tie(2, 1, 3, "a_b", start_date=date(2024, 4, 2)),
                tie(3, 2, 5, "a_b", start_date=date(2024, 4, 2)),
            ],
            "contact_record": [record(key, "case", key) for key in (3, 4, 4, 5)],
        },
        [(1, 4, True), (2, 5, False)],
        columns=("user_id", "record_id", "is_listed"),
    ),
    "list_relationships": Example(
        LISTING_TABLES,
        [
            (1, 1, 2, None, "a_b", "works for", "current"),
            (2, 1, 1, "One", "b_a", "employs", "current"),
            (1, 2, 1, "One", "a_b", "employs", "past"),
            (3, 3, 1, "One", "a_b", "works for", None),
            (3, 4, 2, None, "a_b", "works for", "disabled"),
        ],
    ),
    "relationship_directory": Example(
        LISTING_TABLES,
        [(1, 1, "First", None), (2, 1, None, None)],
        columns=("contact_id", "relationship_id", "city", "email"),
    ),
    "count_relationships": Example(
        LISTING_TABLES, [(1, 2, 1, 1, 0, 1), (2, 1, 1, 0, 0, 0), (3, 2, 0, 0, 1, 1)]
    ),
    "relationship_permission_summary": Example(
        LISTING_TABLES,
        [
            (1, 1, 2, "edit", "view", True),
            (2, 1, 1, "view", "edit", True),
            (1, 2, 1, "none", "edit", False),
        ],
        where="contact_id != 3",
    ),
    "current_employers": Example(
        LISTING_TABLES,
        [(1, 2, "Firm", "firm", False, True), (3, 9, None, None, False, False)],
    ),
    "filter_relationships": Example(
        CONTACT_TYPE_TABLES, [(1, 1, 2, 1, "b"), (3, 4, 4, 1, "both")]
    ),
    "dangling_references": Example(
        CONTACT_TYPE_TABLES,
        [(2, "case_id", 8), (4, "contact_id_a", 9), (4, "relationship_type_id", 9)],
    ),
    "relationship_rule_violations": Example(
        CONTACT_TYPE_TABLES,
        [
            (3, "contact_sub_type_a", "Staff"),
            (3, "contact_type_b", "Organization"),
            (4, "unknown_type", None),
        ],
    ),
    "eligible_relationship_targets": Example(
        CONTACT_TYPE_TABLES, [(1, "a_b", 2, True), (1, "b_a", 1, False)]
    ),
    "validate_relationship_edits": Example(
        CONTACT_TYPE_TABLES,
        [
            (1, "duplicate", 1, 2, 1),
            (2, "saved", 1, 2, 1),
            (3, "saved", 1, 2, 1),
            (4, "invalid", 1, 4, 1),
            (5, "not_found", None, None, None),
        ],
    ),
    "membership_seat_usage": Example(
        INHERITANCE_TABLES,
        [(1, 1, 1, 2, 2, 0, True), (2, 2, None, 1, 0, None, False)],
        where="membership_id IN (1, 2, 5)",
    ),
    "membership_passing_relationships": Example(
        INHERITANCE_TABLES, [(1, 1, 1, 2), (1, 2, 1, 3), (1, 4, 2, 4), (1, 4, 4, 2)]
    ),
    "unsupported_memberships": Example(
        INHERITANCE_TABLES,
        [
            (3, 3, 1, "no_relationship"),
            (6, 6, 5, "owner_lapsed"),
            (7, 7, 99, "owner_missing"),
        ],
    ),
    "membership_chains": Example(
        INHERITANCE_TABLES,
        [
            *(
                (membership_id, "rooted", 1, 1, depth)
                for membership_id, depth in ((1, 0), (2, 1), (3, 1), (4, 2))
            ),
            *(
                (membership_id, outcome, None, None, None)
                for membership_id, outcome in ((5, "ring"), (6, "ring"), (7, "broken"))
            ),
        ],
    ),
    "contact_group_summary": Example(
        GROUP_TABLES,
        [(1, 0, None, None, None), (4, 1, 1, None, None), (5, 3, 3, 1, 2)],
        where="contact_id IN (1, 4, 5)",
    ),
    "effective_group_members": Example(
        GROUP_TABLES,
        [
            *((group_id, 5, "added") for group_id in (1, 2, 3, 5)),
            (1, 3, "added"),
            (5, 1, "both"),
            (5, 3, "search"),
        ],
    ),
    "group_membership_checks": Example(
        GROUP_TABLES, list(enumerate([True, False, False, False, False, False, True]))
    ),
    "roll_up_group_members": Example(
        GROUP_TABLES,
        [(group_id, 5, 0, group_id, str(group_id)) for group_id in range(1, 6)]
        + [(5, 1, 0, 5, "5"), (1, 3, 0, 1, "1"), (2, 3, 1, 1, "2>1")],
    ),
    "search_group_members": Example(
        {
            **GROUP_TABLES,
            "contact_group": [
                *GROUP_TABLES["contact_group"][:3],
                group(4, is_active=False, parent_id=3),
            ]
            + [{**GROUP_TABLES["contact_group"][4], "parent_id": 4}],
            "capability": [user(1, "view_all", "access_deleted")],
            "user_request": [
                request(
                    1,
                    "search",
                    user_id=1,
                    group_id=3,
                    page=2,
                    page_size=2,
                    params={"deleted_contacts": "1"},
                ),
                request(
                    2,
                    "search",
                    user_id=1,
                    group_id=3,
                    params={"operator": "OR", "tag": "vip", "name": "x"},
                ),
                request(3, "search", user_id=1, group_id=4),
            ],
        },
        [(1, 5, 3, None, 3, 3), (2, 1, 1, None, 2, 5), (2, 3, 2, None, 2, 5)],
    ),
    "group_state_drift": Example(
        HISTORY_TABLES,
        [
            (1, 1, "status_differs", "Added", "Removed", 3),
            (1, 4, "no_row", None, "Pending", 7),
            (1, 5, "no_history", "Added", None, None),
        ],
    ),
    "month_end_group_sizes": Example(
        HISTORY_TABLES,
        [
            (1, date(2021, 7, 1), 1, 0, 0),
            (1, date(2024, 5, 1), 2, 1, 0),
            (1, date(2024, 6, 1), 1, 0, 1),
        ],
        where="month_start NOT BETWEEN '2021-08-01' AND '2024-04-01'",
    ),
    "mailings_without_consent": Example(
        HISTORY_TABLES,
        [(2, 1, 1, 3, "Removed", datetime(2024, 6, 1)), (4, 3, 1, None, None, None)],
    ),
    "search_initial_index": Example(
        SEARCH_TABLES, [(1, "", 2, 1), (1, "Z", 2, 3), (1, "É", 1, 5)]
    ),
    "search_records": Example(
        SEARCH_TABLES,
        [("case", 1), ("mailing", 5), ("membership", 1)],
        columns=("record_type", "record_id"),
    ),
}


@pytest.fixture(scope="session")
def example_sources(spark, tmp_path_factory):
    return {
        name: write_source(tmp_path_factory.mktemp(name), example.tables)
        for name, example in EXAMPLES.items()
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, example_sources, name):
    example = EXAMPLES[name]
    result_df = (
        QUERIES[name](spark, example_sources[name])
        .where(example.where)
        .select(*example.columns)
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(example.expected)
