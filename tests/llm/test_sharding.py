import random
from collections import defaultdict

import pytest
from pyspark.sql import Row

from kithgate.llm.sharding import (
    assign_shards,
    find_cross_shard_links,
    equal_value_links,
    allocate_move_quotas,
)
from tests.llm.corpora import with_clashing_columns
from tests.support import create_df, collect_sorted_rows

LINK_SCHEMA = "source_id long, target_id long"


def get_shard_sizes(assignment):
    """Return the total size of each shard, asserting that its slots are contiguous from 0."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted_rows(assignment, "shard", "slot", "size"):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    return [sum(sizes) for sizes in sizes_by_shard.values()]


def test_colocates_duplicates_in_balanced_shards(any_spark):
    columns = (
        "id AS doc_id",
        "if(id < 400, id % 80, id) AS text",
        "1 + text % 9 AS size",
    )
    docs = any_spark.range(2_000).selectExpr(*columns)
    links = equal_value_links(docs, "text")
    assignment = assign_shards(docs, links, 4)
    shard_sizes = get_shard_sizes(assignment)
    assert find_cross_shard_links(assignment, links).count() == 0
    assert len(shard_sizes) == 4 and max(shard_sizes) - min(shard_sizes) <= 2 * 9


def test_oversized_group_fills_a_shard_without_exceeding_capacity(spark):
    docs = spark.range(2_400).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS text", "1 AS size"
    )
    assignment = assign_shards(docs, equal_value_links(docs, "text"), 8)
    assert all(297 <= size <= 303 for size in get_shard_sizes(assignment))
    assert max(
        collect_sorted_rows(
            assignment.where("doc_id % 3 = 0").groupBy("shard").count(), "count"
        )
    ) >= (290,)


def test_detects_communities_when_every_document_is_linked(spark):
    rng = random.Random(0)
    pairs = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(4)
    ]
    docs = spark.range(400).selectExpr("id AS doc_id", "1 AS size")
    links = create_df(spark, LINK_SCHEMA, pairs)
    with pytest.warns(UserWarning, match="not converged"):
        before, after = (
            assign_shards(docs, links, 4, slack=0.05, max_passes=passes)
            for passes in (0, 5)
        )
    assert (
        find_cross_shard_links(after, links).count()
        < find_cross_shard_links(before, links).count() / 3
    )
    assert max(get_shard_sizes(after)) <= 105


def test_quotas_allow_swaps_between_full_shards_and_reject_lowest_gain_move():
    def make_move(source_shard, target_shard, gain_class):
        return Row(
            shard=source_shard,
            wanted=target_shard,
            gain_class=gain_class,
            lot=0,
            size=5,
        )

    accepted_moves, shard_sizes = allocate_move_quotas(
        [make_move(0, 1, 2), make_move(1, 0, 1), make_move(2, 0, 0)],
        [10, 10, 10],
        [10, 10, 10],
    )
    assert (accepted_moves, shard_sizes) == (
        [make_move(1, 0, 1), make_move(0, 1, 2)],
        [10, 10, 10],
    )


def test_handles_edge_case_rows_and_links(spark):
    rows = [(None, 5), (1, 5), (1, 5), (2, None), (3, -4), (4, 10**12), (5, 5)]
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, size long", rows), "shard", "key", "slot"
    )
    links = create_df(spark, LINK_SCHEMA, [(1, 5), (5, 1), (1, 1), (1, None), (2, 99)])
    assignment = assign_shards(docs, links, 3)
    assert collect_sorted_rows(assignment, "doc_id", "size") == [
        (1, 5),
        (2, 0),
        (3, 0),
        (4, 10**12),
        (5, 5),
    ]
    assert (
        get_shard_sizes(assignment)
        and find_cross_shard_links(assignment, links).count() == 0
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    docs = create_df(spark, "doc_id long, size long", [])
    links = create_df(spark, LINK_SCHEMA, [])
    assert assign_shards(docs, links, 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs, links, 0)
