"""Tests for bitmap-based row-level security."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from kithgate import AccessPolicy, Tables
from kithgate.functions import bitmaps
from kithgate.operators import audiences
from kithgate.operators.audiences import Audiences
from kithgate.operators.reach import find_relay_hubs
from kithgate.operators.row_security import get_visible_pairs
from kithgate.plans.staging import stage_as_table
from tests.hubs import build_overlapping_hubs
from tests.support import TODAY, contacts, create_df, collect_sorted_rows, user


def materialize_audiences(lazy_audiences: Audiences) -> Audiences:
    return Audiences(
        *(stage_as_table(df).frame for df in vars(lazy_audiences).values())
    )


def test_bitmap_operations_across_byte_and_bucket_boundaries(spark):
    rng = Random(1)
    boundaries = {1, 8, 9, 512, 513, bitmaps.BUCKET_BITS, bitmaps.BUCKET_BITS + 1}
    left, right = (
        boundaries | {*rng.sample(range(1, stop), 900)} | {*range(600, 700)}
        for stop in (40_000, 80_000)
    )
    input_df = create_df(
        spark, "name int, number bigint", [*product([1], left), *product([2], right)]
    )
    bitmaps_df = stage_as_table(
        bitmaps.build_bitmaps(input_df, ["name"], "number")
    ).frame

    def collect_numbers(df) -> list[int]:
        return [number for (number,) in collect_sorted_rows(df, "number")]

    assert collect_numbers(
        bitmaps.explode_bitmaps(bitmaps.union(bitmaps_df, []), "number")
    ) == sorted(left | right)
    assert collect_numbers(
        bitmaps.explode_bitmaps(bitmaps.intersect_bitmaps(bitmaps_df, [], 2), "number")
    ) == sorted(left & right)
    numbers_df = spark.range(1, 100_000).toDF("number")
    assert collect_numbers(
        numbers_df.join(bitmaps_df.where("name = 1"), bitmaps.contains("number"))
    ) == sorted(left)


@pytest.fixture
def tiny_crowds(monkeypatch):
    monkeypatch.setattr(audiences, "CHAINS_PER_CROWD", 4)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("session", "cascade", "parties"),
    [("small", False, 3), ("small", True, 2), ("large", False, 1)],
)
def test_audiences_match_visible_pairs(
    sessions, odd_source, tiny_crowds, session, cascade, parties
):
    spark, rng = sessions[session], Random(parties)
    policy = AccessPolicy(Tables.from_folder(spark, odd_source), TODAY, cascade)
    visible_pairs = {*collect_sorted_rows(get_visible_pairs(policy))}
    materialized = materialize_audiences(
        Audiences.of(policy, find_relay_hubs(policy.graph, 25))
    )
    assert materialized.listed.count() and collect_sorted_rows(
        materialized.covers.select("crowd.is_hub").distinct()
    ) == [(False,), (True,)]

    columns = [f"party_{i}" for i in range(parties)]
    records = [
        (key, *rng.choices([None, *range(1, 43)], k=parties)) for key in range(3_000)
    ]
    records_df = create_df(
        spark, ", ".join(f"{name} bigint" for name in ("id", *columns)), records
    )
    viewers = {
        row: [
            user_id
            for user_id in range(43)
            if all((user_id, contact_id) in visible_pairs for contact_id in row[1:])
        ]
        for row in records
    }
    assert collect_sorted_rows(materialized.secure(records_df, columns)) == sorted(
        (user_id, *row) for row in records for user_id in viewers[row]
    )
    assert collect_sorted_rows(materialized.count_viewers(records_df, columns)) == [
        (*row, len(viewers[row])) for row in records
    ]


def test_overlapping_hubs_do_not_cause_row_explosion(spark, make_tables):
    size, width, id_stride = 2_000, 300, 10**12
    tables = build_overlapping_hubs(spark, make_tables(), size, width, id_stride)
    materialized = materialize_audiences(Audiences.of(AccessPolicy(tables, TODAY)))
    assert sum(df.count() for df in vars(materialized).values()) < 1.1 * size * width

    records_df = spark.range(size).selectExpr(
        "id AS contact_id", f"(id + {2 * width - 3}) % {size} AS other_id"
    )
    assert collect_sorted_rows(
        materialized.count_viewers(records_df, ["contact_id"])
        .groupBy("viewers")
        .count()
    ) == [(2 * width - 1, size)]
    visible_df = materialized.secure(records_df, records_df.columns)
    by_offset = visible_df.groupBy(
        F.expr(f"pmod(user_id DIV {id_stride} - 1 - contact_id, {size})")
    )
    assert collect_sorted_rows(by_offset.count()) == [
        (width - 2, size),
        (width - 1, size),
    ]
