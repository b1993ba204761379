"""Tests for bitmap-based counts and sums, verified against Python sets."""

from decimal import Decimal
from random import Random

import pytest

from kithgate import AccessPolicy
from kithgate.operators.access_audits import contact_exposure
from kithgate.operators.row_security import compute_contribution_totals
from kithgate.plans import joins, set_unions
from kithgate.plans.set_unions import SetUnions
from tests.hubs import build_overlapping_hubs
from tests.support import TODAY, create_df, collect_sorted_rows


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(set_unions, "UNIONS_PER_PIECE", 3)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("session", "elements"), [("small", 45_000), ("large", 200), ("small", 0)]
)
def test_union_counts_and_sums_match_python_sets(
    sessions, tiny_pieces, session, elements
):
    spark, rng = sessions[session], Random(elements)
    # Set n contains the multiples of n; set 0 is empty.
    sets = {
        set_id: {*range(0, elements, set_id)} for set_id in (2, 3, 5, 7, 11, 199)
    } | {0: set()}
    assignments = [
        (0, 0),
        *((rng.randrange(1, 20), rng.choice([*sets])) for _ in range(60)),
    ]
    unions = {
        holder: set().union(
            *(sets[set_id] for owner, set_id in assignments if owner == holder)
        )
        for holder in range(21)
    }
    ids_df = spark.range(elements)
    members_df = ids_df.selectExpr(
        "id", "explode(array(2, 2, 3, 5, 7, 11, 199)) AS set_id"
    ).where("id % set_id = 0")
    bitmap_unions = SetUnions(
        create_df(spark, "holder int, set_id int", assignments),
        ["holder"],
        members_df,
        "id",
    )

    non_empty = [(holder, union) for holder, union in unions.items() if union]
    assert collect_sorted_rows(bitmap_unions.sizes("size")) == [
        (holder, len(union)) for holder, union in non_empty
    ]
    amounts_df = ids_df.selectExpr(
        "id",
        "if(id % 4 = 0, NULL, id % 50 - 30) AS small",
        f"{2**62}L AS huge",
        "0L AS zero",
    )
    assert collect_sorted_rows(
        bitmap_unions.sums(amounts_df, ["small", "huge", "zero"])
    ) == [
        (holder, sum(key % 50 - 30 for key in union if key % 4), 2**62 * len(union), 0)
        for holder, union in non_empty
    ]
    pairs = sorted(
        (holder, rng.randrange(elements + 9)) for holder in unions for _ in range(30)
    )
    unmatched_df = bitmap_unions.lacking(
        create_df(spark, "holder int, id bigint", pairs)
    )
    assert collect_sorted_rows(unmatched_df) == [
        (holder, key) for holder, key in pairs if key not in unions[holder]
    ]


def test_exposure_and_totals_with_many_overlapping_hubs(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(joins, "HUB_ROWS", 5_000)
    size, width, spacing = 1_000, 100, 10**12
    policy = AccessPolicy(
        build_overlapping_hubs(spark, make_tables(), size, width, spacing), TODAY
    )
    exposure_df = contact_exposure(policy)
    assert collect_sorted_rows(exposure_df) == [
        (key, width if key < 0 else 2 * width - 1, 0) for key in range(-size, size)
    ]

    amount_expr = "CAST((id - 300) * 1234567.89 AS decimal(12, 2)) AS amount"
    literal_exprs = ["'contribution' AS record_type", "'Completed' AS status"]
    records_df = spark.range(size).selectExpr(
        "id", "id AS contact_id", amount_expr, *literal_exprs
    )
    visible_donors = {
        key: [(key + offset) % size for offset in range(1 - width, width)]
        for key in range(size)
    }
    assert collect_sorted_rows(compute_contribution_totals(records_df, policy)) == [
        (
            (key + 1) * spacing,
            len(donors),
            len(donors),
            sum(donor - 300 for donor in donors) * Decimal("1234567.89"),
        )
        for key, donors in visible_donors.items()
    ]
