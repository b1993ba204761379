"""Tests that compare approximate queries with exact results."""

import pytest

from kithgate import Tables
from kithgate.operators import group_estimates
from kithgate.queries import audits, audits_sql, groups, groups_sql
from tests.support import collect_sorted_rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    ("session", "data"), [("small", "sf0.1"), ("small", "odd"), ("large", "odd")]
)


def collect_estimates_and_actuals(df, sql: str, source: str) -> list[tuple]:
    """Assert that the exact columns match, then return rows of (*exact columns, estimate, actual)."""
    estimated_rows = collect_sorted_rows(df)
    exact_rows = sorted(run_sql(sql, source)[1])
    assert exact_rows and [row[:-1] for row in estimated_rows] == [
        row[:-1] for row in exact_rows
    ]
    return [(*row, exact_row[-1]) for row, exact_row in zip(estimated_rows, exact_rows)]


@pytest.mark.concurrent
@parametrize_datasets
def test_approx_reach_sizes_within_tolerance(sessions, sources, session, data):
    spark, source = sessions[session], sources[data]
    rows = collect_estimates_and_actuals(
        audits.approx_reach_sizes(spark, source), audits_sql.EXACT_REACH_SIZES, source
    )
    for _, direct_count, estimate, actual in rows:
        assert estimate >= direct_count and abs(estimate - actual) <= max(
            0.1 * actual, 1
        )


@pytest.mark.concurrent
@parametrize_datasets
def test_approx_group_audiences_within_tolerance(sessions, sources, session, data):
    spark, source = sessions[session], sources[data]
    rows = collect_estimates_and_actuals(
        groups.approx_group_audiences(spark, source),
        groups_sql.EXACT_GROUP_AUDIENCES,
        source,
    )
    for *_, estimate, actual in rows:
        assert abs(estimate - actual) <= max(0.05 * actual, 2)


@pytest.mark.concurrent
@parametrize_datasets
def test_approx_group_overlap_within_tolerance(sessions, sources, session, data):
    spark, source = sessions[session], sources[data]
    rows = collect_estimates_and_actuals(
        groups.approx_group_overlap(spark, source),
        groups_sql.EXACT_GROUP_OVERLAP,
        source,
    )
    for _, _, *sizes, estimate, actual in rows:
        assert (
            0 <= estimate <= min(sizes)
            and abs(estimate - actual) <= 0.1 * actual + 0.01 * min(sizes) + 1
        )


def test_overlap_estimates_for_groups_far_exceeding_signature_size(spark):
    # Group n contains the contacts whose IDs are multiples of n.
    num_contacts = 600_000
    members_df = spark.range(num_contacts).selectExpr(
        "id AS contact_id",
        "explode(array(1L, 3L, 50L)) AS group_id",
        "'Added' AS status",
    )
    table_dfs = {
        "group_contact": members_df.where("contact_id % group_id = 0"),
        "contact_group": spark.range(51).selectExpr("id", "true AS is_active"),
    }
    rows = collect_sorted_rows(
        group_estimates.estimate_overlaps(Tables(table_dfs.get)),
        "group_id_a",
        "group_id_b",
        "shared_estimate",
    )
    assert [(a, b) for a, b, _ in rows] == [(1, 3), (1, 50), (3, 50)]
    for a, b, estimate in rows:
        assert estimate == pytest.approx(num_contacts / a / b, rel=0.1)


@pytest.mark.concurrent
@parametrize_datasets
def test_approx_subscription_length_quantiles_within_tolerance(
    sessions, sources, session, data
):
    spark, source = sessions[session], sources[data]
    lengths_by_group = dict(run_sql(groups_sql.EXACT_SUBSCRIPTION_LENGTHS, source)[1])
    rows = collect_sorted_rows(groups.approx_subscription_lengths(spark, source))
    assert lengths_by_group and {group_id: count for group_id, count, *_ in rows} == {
        group_id: len(lengths) for group_id, lengths in lengths_by_group.items()
    }
    for group_id, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths_by_group[group_id]
            assert (
                sum(length <= estimate for length in lengths_by_group[group_id]) / count
                >= quantile - 0.01
            )
            assert (
                sum(length < estimate for length in lengths_by_group[group_id]) / count
                <= quantile + 0.01
            )
