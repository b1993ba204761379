"""Tests that duplicate detection only processes conflicting creates."""

from kithgate.operators import changes
from tests.support import contacts, create, collect_sorted_rows


def test_only_creates_for_same_relationship_need_conflict_resolution(
    make_tables, monkeypatch
):
    change_rows = [create(1, 10, 1, 2), create(2, 11, 2, 1), create(3, 12, 1, 3)]
    tables = make_tables(
        contact=contacts(1, 2, 3),
        relationship_type=[{"id": 1}],
        relationship_change=change_rows,
    )
    resolve_conflicts = changes._first_come
    captured_dfs = []
    monkeypatch.setattr(
        changes,
        "_first_come",
        lambda df: captured_dfs.append(df) or resolve_conflicts(df),
    )
    validated_df = changes.validate_creates(tables.relationship_change, tables)
    assert collect_sorted_rows(validated_df, "change_id", "outcome") == [
        (1, "valid"),
        (2, "duplicate"),
        (3, "valid"),
    ]
    assert collect_sorted_rows(captured_dfs[0], "change_id") == [(1,), (2,)]
