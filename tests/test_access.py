"""Tests for access control on a graph small enough to verify by hand."""

from dataclasses import replace
from datetime import timedelta

import pytest

from kithgate import AccessPolicy, Tables
from kithgate.operators import candidates, reach, row_security
from kithgate.operators.secured_listing import get_relationship_pages
from tests.support import (
    TODAY,
    contacts,
    create_df,
    collect_sorted_rows,
    tie,
    user,
    write_source,
)

ONE_DAY = timedelta(days=1)

PAGE_REQUEST_SCHEMA = "request_id bigint, user_id bigint, contact_id bigint, context string, page int, page_size int"

RELATIONSHIPS = [
    tie(1, 1, 2, "a_b"),
    tie(2, 2, 3, "a_b_v"),
    tie(3, 3, 4, "a_b"),
    tie(4, 4, 5, "a_b"),
    tie(5, 5, 3, "a_b"),
    tie(6, 6, 1, "b_a"),
    tie(7, 6, 7, "a_b"),
    tie(8, 1, 8, "a_b"),
    tie(9, 8, 9, "a_b"),
    tie(10, 1, 10, "a_b", end_date=TODAY - ONE_DAY),
    tie(11, 1, 11, "a_b", start_date=TODAY + ONE_DAY),
    tie(12, 1, 12, "a_b_v", start_date=TODAY, end_date=TODAY),
    tie(13, 1, 13, "a_b", is_active=False),
    tie(14, 14, 14, "a_b"),
    tie(15, 15, 16, "a_b"),
    tie(16, 17, 2, "b_a"),
    tie(17, 1, 15),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write contacts 1 to 17, with 8 deleted. User 1 can edit assigned contacts and user 16 can view all."""
    rows = {
        "contact": [
            *contacts(*range(1, 8), *range(9, 18)),
            *contacts(8, is_deleted=True),
        ],
        "capability": [user(1, "edit_assigned"), user(16, "view_all")],
        "contact_relationship": RELATIONSHIPS,
        "relationship_type": [{"id": 1}],
    }
    return write_source(tmp_path_factory.mktemp("graph"), rows)


@pytest.fixture(scope="module")
def policy(spark, source):
    return AccessPolicy(Tables.from_folder(spark, source), TODAY)


def ids(df, column="contact_id") -> list[int]:
    return [key for (key,) in collect_sorted_rows(df, column)]


def build_requests_for_all_contacts(policy):
    return policy.tables.contact.selectExpr(
        "1L AS batch_id",
        "1L AS user_id",
        "id AS contact_id",
        "explode(array('view', 'edit')) AS action",
    )


def allowed(decisions_df) -> dict[str, list[int]]:
    rows = collect_sorted_rows(decisions_df.where("allowed"), "action", "contact_id")
    return {
        action: [key for row_action, key in rows if row_action == action]
        for action in ("view", "edit")
    }


def test_access_expands_with_traversal_depth(policy):
    users_df = policy.tables.capability
    assert ids(reach.direct_access(users_df, policy.graph)) == [2, 6, 8, 12]
    assert ids(reach.inherited_access(users_df, policy.graph)) == [
        2,
        3,
        6,
        7,
        8,
        12,
        17,
    ]
    assert ids(reach.access_closure(users_df, policy.graph)) == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        12,
        17,
    ]


@pytest.mark.parametrize(
    ("cascade", "viewable"),
    [(False, [2, 3, 6, 7, 12, 17]), (True, [2, 3, 4, 5, 6, 7, 12, 17])],
)
def test_decisions_match_permitted_sets(policy, cascade, viewable):
    policy = replace(policy, cascade=cascade)
    expected = {"view": viewable, "edit": [2, 6, 7, 17]}
    assert allowed(policy.decide(build_requests_for_all_contacts(policy))) == expected
    assert allowed(policy.permitted().selectExpr("*", "true AS allowed")) == expected


def test_extending_edit_rule_uses_only_edit_grants(spark, policy):
    rule_df = create_df(spark, "user_id bigint, contact_id bigint", [(1, 15), (1, 8)])
    assert ids(
        candidates.extend_rule_with_grants(
            rule_df, policy.tables.capability, policy, "edit"
        )
    ) == [2, 6, 7, 15, 17]


def test_permissioned_contacts_ignore_start_dates(policy):
    tables = policy.tables
    assert ids(
        candidates.permissioned_contacts(
            tables.capability, tables, TODAY, relationship_type_id=1
        )
    ) == [2, 11]
    assert (
        ids(
            candidates.permissioned_contacts(
                tables.capability, tables, TODAY, relationship_type_id=2
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("user_id", "expected"),
    [(1, [2, 7, 16]), (16, [*range(1, 8), *range(10, 18)]), (99, [])],
)
def test_secured_view_returns_rows_where_all_contacts_are_visible(
    spark, policy, user_id, expected
):
    relationships_df = policy.tables.contact_relationship
    row_security.create_secured_view(
        "my_ties", relationships_df, ["contact_id_a", "contact_id_b"], policy, user_id
    )
    assert ids(spark.sql("SELECT id FROM my_ties"), "id") == expected


@pytest.mark.parametrize(("cascade", "others"), [(False, [2]), (True, [2, 4, 5])])
def test_pages_show_only_viewable_contacts(spark, policy, cascade, others):
    requests_df = create_df(
        spark,
        PAGE_REQUEST_SCHEMA,
        [(1, 1, 3, None, None, None), (2, 1, 15, "all", None, None)],
    )
    assert (
        ids(
            get_relationship_pages(requests_df, replace(policy, cascade=cascade)),
            "other_id",
        )
        == others
    )


def test_pages_support_custom_sort_order(spark, policy):
    requests_df = create_df(spark, PAGE_REQUEST_SCHEMA, [(1, 16, 3, "all", 1, 2)])
    pages_df = get_relationship_pages(
        requests_df, policy, sort_by=["other_id"], descending=True
    )
    assert collect_sorted_rows(pages_df, "position", "other_id", "total") == [
        (1, 5, 3),
        (2, 4, 3),
    ]
