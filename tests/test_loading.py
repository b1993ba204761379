"""Tests for handling duplicate and null keys during loading."""

from kithgate.operators.feeds import deduplicate_repeated_keys
from kithgate.plans.staging import stage
from tests.support import contacts, create_df, collect_sorted_rows, user


def test_null_keys_are_deduplicated_like_other_keys(spark):
    df = create_df(
        spark,
        "note string, id bigint",
        [("a", 1), ("a", 1), ("b", 2), ("c", None), ("c", None)],
    )
    duplicate_keys = stage(df.groupBy("id").count().where("count > 1"))
    assert collect_sorted_rows(deduplicate_repeated_keys(df, "id", duplicate_keys)) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]
