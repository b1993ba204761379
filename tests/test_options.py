"""Tests for listing, group and search operator options that the built-in queries leave at their defaults."""

import pytest

from kithgate import AccessPolicy
from kithgate.operators import groups, search, type_rules
from kithgate.operators.filters import lookup
from kithgate.operators.search_matching import NAME_SEARCH_THRESHOLD
from tests.odd_tables import NAMES
from tests.support import (
    TODAY,
    contacts,
    create_df,
    request,
    collect_sorted_rows,
    tie,
    user,
)

RELATIONSHIP_TYPES = [
    {
        "id": 1,
        "name_a_b": "knows",
        "name_b_a": "known by",
        "label_a_b": "Knows",
        "label_b_a": "Knows",
    },
    {
        "id": 2,
        "label_a_b": "Works at",
        "label_b_a": "Employs",
        "contact_type_b": "Organization",
    },
    {
        "id": 3,
        "label_a_b": "Tutors",
        "label_b_a": "Learns",
        "contact_sub_type_a": "Staff",
        "contact_sub_type_b": "Pupil",
    },
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["1_a_b", "3_a_b", "2_a_b"]),
        ({"prefer": "b_a"}, ["1_b_a", "3_a_b", "2_a_b"]),
        ({"prefer": None, "other_type": "Individual"}, ["1_a_b", "1_b_a", "3_a_b"]),
        ({"subtype_only": True}, ["3_a_b"]),
        ({"ignore_rules": True}, ["2_b_a", "1_a_b", "3_b_a", "3_a_b", "2_a_b"]),
        ({"text": "name"}, ["2_a_b", "3_a_b", "1_b_a", "1_a_b"]),
    ],
)
def test_applicable_types_respect_options(make_tables, options, expected):
    tables = make_tables(
        contact=contacts(1, contact_sub_type=["Staff"]),
        relationship_type=RELATIONSHIP_TYPES,
    )
    types_df = type_rules.get_applicable_types(
        tables.contact, tables.relationship_type, **options
    )
    assert [
        f"{type_id}_{direction}"
        for _, type_id, direction in collect_sorted_rows(
            types_df, "position", "relationship_type_id", "direction"
        )
    ] == expected


def test_lookup_ignores_null_and_duplicate_keys(spark):
    df = create_df(spark, "id bigint, value string", [(1, "a"), (2, "b"), (None, "c")])
    assert collect_sorted_rows(
        lookup(df, create_df(spark, "id bigint", [(1,), (1,), (None,)]))
    ) == [(1, "a")]


def test_private_hidden_and_smart_group_filters_are_configurable(make_tables):
    defaults = {"is_active": True, "is_hidden": False, "visibility": "Public"}
    variants = [
        {},
        {"visibility": groups.PRIVATE_VISIBILITY},
        {"is_hidden": True},
        {"saved_search_id": 1},
    ]
    tables = make_tables(
        contact_group=[
            {"id": key, **defaults, **variant}
            for key, variant in enumerate(variants, 1)
        ],
        group_contact=[
            {"id": key, "group_id": key, "contact_id": 1, "status": "Added"}
            for key in (1, 2, 3, 4)
        ],
        subscription_history=[
            {"id": 7, "group_id": 2, "contact_id": 1, "method": "Web"}
        ],
    )

    def collect_group_ids(df) -> list[int]:
        return [group_id for (group_id,) in collect_sorted_rows(df, "group_id")]

    assert collect_group_ids(groups.list_groups(tables, public_only=True)) == [1, 3, 4]
    assert collect_group_ids(groups.get_group_details(tables, hidden=True)) == [1, 2, 3]
    assert collect_group_ids(
        groups.get_group_details(tables, smart=True, public_only=True)
    ) == [1, 4]
    assert collect_group_ids(groups.get_subscription_details(tables, "Web")) == [2]
    assert collect_group_ids(groups.get_subscription_details(tables, None)) == [
        1,
        2,
        3,
        4,
    ]


def test_search_supports_initial_filter_custom_sort_and_reverse_direction(make_tables):
    names = {1: " ana", 2: "Bo", 3: "Ann", 4: "Zed"}
    tables = make_tables(
        contact=[
            row
            for contact_id, name in names.items()
            for row in contacts(contact_id, sort_name=name)
        ],
        capability=[user(4, "view_all")],
        contact_relationship=[tie(1, 2, 1), tie(2, 2, 3), tie(3, 3, 4)],
        user_request=[
            request(1, "search", user_id=4),
            request(2, "search", user_id=4, params={"name": "AN"}),
        ],
    )
    results = search.run_searches(
        search.parse_search_requests(tables.user_request), AccessPolicy(tables, TODAY)
    )
    assert collect_sorted_rows(
        results.pages(initial="B"), "request_id", "contact_id", "position", "total"
    ) == [(1, 2, 1, 1)]
    by_length_df = results.pages(sort_by="length(sort_name)", descending=True).where(
        "request_id = 1"
    )
    assert collect_sorted_rows(by_length_df, "position", "contact_id") == [
        (1, 1),
        (2, 4),
        (3, 3),
        (4, 2),
    ]
    related_df = results.related(tables.contact_relationship, "b_a").where(
        "request_id = 2"
    )
    assert collect_sorted_rows(related_df, "contact_id", "matches") == [(2, 2)]


def test_indexed_name_search_matches_substring_search(make_tables):
    names = dict(enumerate(NAMES, 1))
    search_terms = sorted(
        {
            name[start : start + size]
            for name in NAMES
            if name
            for start in (0, 1)
            for size in (1, 2, 3, 5)
        }
        - {""}
    )
    assert len(set(map(str.lower, search_terms))) > NAME_SEARCH_THRESHOLD
    tables = make_tables(
        contact=[
            row
            for contact_id, name in names.items()
            for row in contacts(contact_id, sort_name=name)
        ],
        capability=[user(1, "view_all")],
        user_request=[
            request(request_id, "search", user_id=1, params={"name": term})
            for request_id, term in enumerate(search_terms)
        ],
    )
    results = search.run_searches(
        search.parse_search_requests(tables.user_request),
        AccessPolicy(tables, TODAY),
        among="id != 5",
    )
    assert collect_sorted_rows(results.pages(), "request_id", "contact_id") == [
        (request_id, contact_id)
        for request_id, term in enumerate(search_terms)
        for contact_id, name in names.items()
        if contact_id != 5 and term.lower() in (name or "").lower()
    ]
