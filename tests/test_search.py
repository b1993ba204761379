"""Tests for search: nested criteria, the stored name index, initials and mailing filters."""

import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from kithgate import AccessPolicy, Tables
from kithgate.functions.criteria import (
    all_of,
    any_of,
    between,
    contains,
    equals,
    negate,
)
from kithgate.jobs import groups
from kithgate.jobs.search import answer_searches, refresh_name_index
from kithgate.operators.criteria_matching import match_criteria
from kithgate.operators.group_members import check_membership
from kithgate.operators.search import (
    run_criteria_searches,
    run_searches,
    parse_search_requests,
)
from tests.hubs import HUB_SIZE, build_hub_policy
from tests.support import (
    NOON,
    TODAY,
    contacts,
    create_df,
    read_source,
    request,
    collect_sorted_rows,
    tie,
    user,
)

OPERANDS = {
    "sort_name": ["arn", "ARN", "rn, r", "Ä", "%_", "", None],
    "job_title": ["null", " padded ", 'say "hi"', "\\", "日本"],
    "tags": ["chess", "Chess", "cho"],
    "addresses.city": ["éstby", " ÉSTBY", "stb"],
    "addresses.primary.city": ["Éstby", "z"],
    "emails.email": ["b@example.org", "@EXAMPLE"],
    "is_deceased": ["true", "false"],
    "id": [-3, 2, 10, 25.5, "7"],
    "groups": [1, 4, 10],
}


def random_criteria(rng: Random, depth: int) -> dict:
    node_type = rng.choice(["and", "or", "not", "test"]) if depth else "test"
    if node_type == "not":
        return {"not": random_criteria(rng, depth - 1)}
    if node_type != "test":
        return {
            node_type: [
                random_criteria(rng, depth - 1)
                for _ in range(rng.choice([0, 1, 2, 2, 3, 3]))
            ]
        }
    field = rng.choice([*OPERANDS])
    operators = rng.choice(
        [["equals"], ["equals"], ["contains"], ["from"], ["to"], ["from", "to"]]
    )
    return {
        "field": field,
        "exact": rng.random() < 0.3,
        **{op: rng.choice(OPERANDS[field]) for op in operators},
    }


def matches_criteria(contact: dict, criteria: dict) -> bool:
    if "not" in criteria:
        return not matches_criteria(contact, criteria["not"])
    if "field" not in criteria:
        return (all if "and" in criteria else any)(
            matches_criteria(contact, child) for child in [*criteria.values()][0]
        )
    column, *path = criteria["field"].split(".")
    values = contact[column] if isinstance(contact[column], list) else [contact[column]]
    for segment in path:
        entries = [
            entry
            for entry in values
            if entry and (segment != "primary" or entry["is_primary"])
        ]
        values = (
            entries if segment == "primary" else [entry[segment] for entry in entries]
        )

    def normalize(value):
        if column in ("id", "groups") and "contains" not in criteria:
            return float(value)
        text = json.dumps(value) if isinstance(value, bool) else str(value)
        return text if criteria["exact"] else text.lower()

    methods = {
        "equals": "__eq__",
        "contains": "__contains__",
        "from": "__ge__",
        "to": "__le__",
    }
    operands = {
        method: normalize(criteria[op])
        for op, method in methods.items()
        if criteria.get(op) is not None
    }
    normalized = [normalize(value) for value in values if value not in (None, "")]
    has_match = any(
        all(getattr(value, method)(operand) for method, operand in operands.items())
        for value in normalized
    )
    return has_match and bool(operands) and "" not in operands.values()


@pytest.mark.concurrent
@pytest.mark.parametrize(("session", "seed"), [("small", 1), ("large", 2)])
def test_random_criteria_match_row_by_row_evaluation(
    sessions, odd_source, session, seed
):
    spark, rng = sessions[session], Random(seed)
    contact_rows, statuses = map(
        read_source(odd_source).get, ("contact", "group_contact")
    )
    for contact in contact_rows:
        added_rows = (
            row
            for row in statuses
            if (row["contact_id"], row["status"]) == (contact["id"], "Added")
        )
        contact["groups"] = [row["group_id"] for row in added_rows]
    trees = [random_criteria(rng, key % 7) for key in range(600)]
    scopes = [contact_rows, contact_rows[:3]]
    searches = [(key, key % 2, json.dumps(tree)) for key, tree in enumerate(trees)]
    matches_df = match_criteria(
        create_df(spark, "search_id int, scope int, criteria string", searches),
        create_df(
            spark,
            "scope int, contact_id bigint",
            [(key, row["id"]) for key in (0, 1) for row in scopes[key]],
        ),
        Tables.from_folder(spark, odd_source),
    )
    assert collect_sorted_rows(matches_df) == [
        (key, contact["id"])
        for key, tree in enumerate(trees)
        for contact in scopes[key % 2]
        if matches_criteria(contact, tree)
    ]


def make_contact_with_addresses(
    contact_id: int, name: str, job_title: str | None, *cities: str
) -> dict:
    return contacts(
        contact_id,
        sort_name=name,
        job_title=job_title,
        addresses=[{"city": city} for city in cities],
    )[0]


# Synthetic test data: all names and cities are fictional.
CONTACTS_WITH_ADDRESSES = [
    make_contact_with_addresses(1, "Dov", "Nurse", "Aby"),
    make_contact_with_addresses(2, "cal", "nurse", "Eby", "ABY"),
    make_contact_with_addresses(3, "Bea", None, "Aby"),
    make_contact_with_addresses(4, "Abe", "Cook", "Aby"),
    make_contact_with_addresses(5, "Eli", "Cook"),
]


def test_criteria_search_paginates_visible_matches_per_request(spark, make_tables):
    tables = make_tables(
        contact=CONTACTS_WITH_ADDRESSES,
        capability=[user(1, "view_assigned"), user(2, "view_all")],
        contact_relationship=[tie(1, 1, 3, "a_b_v")],
    )
    non_nurse_in_aby = all_of(
        equals("addresses.city", "aby"), negate(equals("job_title", "nurse"))
    )
    searches = [
        (2, non_nurse_in_aby),
        (1, non_nurse_in_aby),
        (2, any_of(contains("job_title", "URS"), between("id", 5))),
        (1, F.lit(None)),
        (2, negate(equals("no_such_field", "x"))),
        (2, F.lit('{"not": ')),
        (9, all_of()),
    ]
    structs = [
        F.struct(
            F.lit(user_id).alias("user_id"), criteria.cast("string").alias("criteria")
        )
        for user_id, criteria in searches
    ]
    requests_df = spark.range(1).select(
        F.posexplode(F.array(*structs)).alias("request_id", "asked")
    )
    requests_df = requests_df.selectExpr(
        "request_id", "asked.*", "1 AS page", "2 AS page_size", "false AS wants_deleted"
    )
    assert collect_sorted_rows(
        run_criteria_searches(requests_df, AccessPolicy(tables, TODAY)).pages()
    ) == [
        *((0, 3, 2, "Bea", 2), (0, 4, 1, "Abe", 2), (1, 3, 1, "Bea", 1)),
        *((2, 1, 2, "Dov", 3), (2, 2, 1, "cal", 3), (3, 3, 1, "Bea", 1)),
    ]


def test_search_cost_through_hub_is_bounded_by_most_selective_predicates(
    spark, make_tables
):
    selective_filter = any_of(
        equals("tags", F.col("id") + 1), between("id", F.col("id") + 3, F.col("id") + 3)
    )
    criteria = all_of(
        equals("is_deleted", False), negate(equals("job_title", "x")), selective_filter
    ).alias("criteria")
    criteria_df = spark.range(HUB_SIZE // 5).select("id", criteria)
    requests_df = criteria_df.selectExpr(
        "id AS request_id", "id AS user_id", "criteria", "false AS wants_deleted"
    )
    results = run_criteria_searches(requests_df, build_hub_policy(spark, make_tables()))
    offsets_df = results.matches.groupBy(F.expr("contact_id - search_id")).count()
    assert collect_sorted_rows(offsets_df) == [(1, HUB_SIZE // 10), (3, HUB_SIZE // 10)]


def test_smart_group_membership_uses_saved_criteria(spark, make_store):
    saved_search_fields = {
        "saved_search_id": 7,
        "saved_search": {"contact_type": "Individual"},
        "is_active": True,
    }
    store = make_store(
        contact=CONTACTS_WITH_ADDRESSES,
        contact_group=[
            {"id": 1, **saved_search_fields},
            {"id": 2, **saved_search_fields},
        ],
        group_contact=[
            {"id": 1, "group_id": 1, "contact_id": 4, "status": "Removed"},
            {"id": 2, "group_id": 1, "contact_id": 1, "status": "Added"},
        ],
    )
    with pytest.raises(ValueError, match="faulty"):
        groups.save_group_criteria(store, 1, '{"field": "job", "equals": "nurse"}')
    groups.save_group_criteria(
        store, 1, '{"not": {"field": "job_title", "equals": "nurse"}}'
    )
    expected = [
        (1, 1),
        (1, 3),
        (1, 5),
        *((2, contact_id) for contact_id in range(1, 6)),
    ]
    assert (
        collect_sorted_rows(
            groups.refresh_group_members(store), "group_id", "contact_id"
        )
        == expected
    )
    pairs_df = spark.range(12).selectExpr(
        "1 + id % 2 AS group_id", "id DIV 2 AS contact_id"
    )
    assert (
        collect_sorted_rows(
            check_membership(pairs_df, store.latest().tables).where("is_member"),
            *pairs_df.columns
        )
        == expected
    )


def test_initials_with_same_lowercase_have_distinct_first_positions(make_tables):
    names = [None, "", " ", " kb", "ka", "\N{KELVIN SIGN}b", "Kc", "la"]
    tables = make_tables(
        contact=[
            contacts(contact_id, sort_name=name)[0]
            for contact_id, name in enumerate(names)
        ],
        capability=[user(1, "view_all")],
        user_request=[request(1, "search", user_id=1)],
    )
    index_df = run_searches(
        parse_search_requests(tables.user_request), AccessPolicy(tables, TODAY)
    ).initial_index()
    assert collect_sorted_rows(index_df.drop("request_id")) == [
        ("", 3, 1),
        ("K", 3, 4),
        ("L", 1, 8),
        ("\N{KELVIN SIGN}", 1, 6),
    ]


def test_mailing_counts_apply_filters_per_search(spark, make_tables):
    mailings = [
        (1, "Opened", NOON),
        (1, "Delivered", NOON - timedelta(days=9)),
        (2, "Opened", None),
        (3, "Opened", NOON),
    ]
    records = [
        {
            "id": record_id,
            "record_type": "mailing",
            "contact_id": contact_id,
            "status": status,
            "ts": ts,
        }
        for record_id, (contact_id, status, ts) in enumerate(mailings)
    ]
    tables = make_tables(
        contact=[*contacts(1, 2), *contacts(3, is_deleted=True)],
        capability=[user(1, "view_all")],
        contact_record=[
            *records,
            records[0],
            {"id": 9, "record_type": "case", "contact_id": 1},
        ],
        user_request=[
            request(request_id, "search", user_id=1) for request_id in (1, 2, 3)
        ],
    )
    filters = [
        (1, None, None, None),
        (2, "Opened", None, None),
        (3, None, NOON.date(), TODAY),
    ]
    filters = create_df(
        spark,
        "request_id bigint, mailing_status string, first_day date, last_day date",
        filters,
    )
    results = run_searches(
        parse_search_requests(tables.user_request).join(filters, "request_id"),
        AccessPolicy(tables, TODAY),
    )
    assert collect_sorted_rows(results.mailing_recipients(tables.contact_record)) == [
        *(
            (1, 1, 2, NOON),
            (1, 2, 1, None),
            (2, 1, 1, NOON),
            (2, 2, 1, None),
            (3, 1, 1, NOON),
        )
    ]
