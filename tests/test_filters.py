"""Tests for filtering tables by lookup keys."""

from kithgate.operators.filters import lookup
from tests.support import contacts, create_df, get_physical_plan, collect_sorted_rows


def test_null_key_filter_is_pushed_down_to_scan(spark, make_tables):
    tables = make_tables(
        contact=[*contacts(1, 2, 3), *contacts(4, primary_contact_id=1)]
    )
    matched_df = lookup(
        tables.contact, create_df(spark, "primary_contact_id bigint", [(1,), (None,)])
    )
    assert "PushedFilters: [IsNotNull(primary_contact_id)]" in get_physical_plan(
        matched_df
    )
    assert collect_sorted_rows(matched_df, "id") == [(4,)]
