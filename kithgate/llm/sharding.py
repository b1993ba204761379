"""Shard linked documents using balanced label propagation (after Ugander and Backstrom, 2013).

Linked documents are initially distributed evenly by size. Each pass uses joins to find the shard with the most
neighbours of each document, then moves documents there subject to shard capacity. Small unlinked documents cannot
affect the edge cut, so they are excluded from propagation and used to balance the shards at the end.
"""

import warnings
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kithgate.llm.frames import bisect_right_column, deduplicate_by_key
from kithgate.llm.prefix_sums import PrefixSums
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import Staged, broadcast_if_small, stage_as_table

# Quotas are allocated to bins of similar moves, so the driver collects per-bin totals rather than documents.
# There are at most this many bins, or one per gain class and shard pair if that is greater.
MOVE_BINS = 32_768
GAIN_CLASSES = 4
BIN_KEY = ["shard", "wanted", "gain_class", "lot"]


def equal_value_links(df: DataFrame, key_col: str) -> DataFrame:
    """Link each `doc_id` to the smallest one with the same `key_col`, forming one star graph per group of any size."""
    groups = df.groupBy(key_col).agg(
        F.min("doc_id").alias("target_id"), F.count("*").alias("members")
    )
    linked = skew_join(
        df.selectExpr("doc_id AS source_id", key_col),
        groups.where("members > 1"),
        [key_col],
    )
    return linked.where("source_id != target_id").select("source_id", "target_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_passes: int | None = None,
) -> DataFrame:
    """Assign each document (`doc_id`, `size`) a `shard` and a contiguous, zero-based `slot` within that shard.

    `links` has `source_id` and `target_id`. No shard exceeds the mean shard size by more than the `slack` fraction
    plus one document, so a group too large for one shard is split. Each pass reduces the number of cross-shard links,
    and passes continue until no move is accepted. Reaching `max_passes` first stops them early with a warning.

    Rows with a null id are dropped, the rest are deduplicated by id, and null or negative sizes are treated as 0.
    Duplicate links (in either direction), self-loops and dangling links have no effect. Ties resolve to the lower
    shard. Other columns are ignored, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    doc_sizes = deduplicate_by_key(
        docs.selectExpr("doc_id", "bigint(greatest(size, 0)) AS size"), "doc_id"
    )
    bidirectional_expr = (
        "stack(2, source_id, target_id, target_id, source_id) AS (doc_id, neighbour)"
    )
    edges = stage_as_table(
        links.where("source_id != target_id").selectExpr(bidirectional_expr).distinct()
    )
    linked = edges.frame.selectExpr("doc_id", "true AS is_linked").distinct()
    nodes = stage_as_table(
        doc_sizes.join(linked, "doc_id", "left").selectExpr(
            "*", "xxhash64(doc_id) AS key"
        ),
        size="zeroifnull(sum(size))",
    )
    mean_shard_size = nodes.observed["size"] / num_shards
    is_large_doc = F.col("size") > max(
        slack * mean_shard_size, 2 * nodes.observed["size"] / max(nodes.rows, 1)
    )
    flagged_nodes = nodes.frame.withColumn(
        "is_filler", F.col("is_linked").isNull() & ~is_large_doc
    )
    size_sums = PrefixSums(flagged_nodes, ["is_filler"], "size")
    total_sizes = defaultdict(int, size_sums.totals("length").collect())
    doc_offsets = size_sums.before_each_row("before", "doc_id")

    assignment = stage_as_table(
        _fill_shards(
            doc_offsets.where("NOT is_filler"), total_sizes[False], [0] * num_shards
        )
    )
    size_by_shard = dict(assignment.frame.groupBy("shard").sum("size").collect())
    loads = [size_by_shard.get(shard, 0) for shard in range(num_shards)]
    capacities = [max(load, (1 + slack) * mean_shard_size) for load in loads]
    for pass_index in count() if edges.rows else ():
        moves = _propose_moves(assignment, edges, num_shards, pass_index)
        bins = (
            moves.frame.groupBy(*BIN_KEY).agg(F.sum("size").alias("size")).collect()
            if moves.rows
            else []
        )
        accepted_bins, new_loads = allocate_move_quotas(bins, loads, capacities)
        if accepted_bins and pass_index == max_passes:
            warnings.warn(
                f"label propagation has not converged after {pass_index} passes",
                stacklevel=2,
            )
        if not accepted_bins or pass_index == max_passes:
            break
        assignment, loads = _apply_moves(assignment, moves, accepted_bins), new_loads

    all_docs = assignment.frame.unionByName(
        _fill_shards(doc_offsets.where("is_filler"), total_sizes[True], loads)
    )
    slots = PrefixSums(
        stage_as_table(all_docs).frame.selectExpr("*", "xxhash64(1, doc_id) AS key"),
        ["shard"],
        "1",
    )
    return slots.before_each_row("slot", "doc_id").select(
        "doc_id", "size", "shard", "slot"
    )


def find_cross_shard_links(assignment: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose endpoints are in different shards."""
    lookups = (
        assignment.selectExpr(f"doc_id AS {side}_id", f"shard AS {side}_shard")
        for side in ("source", "target")
    )
    joined = (
        links.select("source_id", "target_id")
        .join(next(lookups), "source_id")
        .join(next(lookups), "target_id")
    )
    return joined.where("source_shard != target_shard").select("source_id", "target_id")


def allocate_move_quotas(
    bins: Sequence[Row], loads: Sequence[int], capacities: Sequence[float]
) -> tuple[list[Row], list[int]]:
    """Return the move bins that fit within shard capacities, and the resulting shard loads.

    All moves are accepted initially, which allows swaps and cycles between full shards. While a shard is
    over capacity, its lowest-gain incoming bin is rolled back.
    """
    loads = list(loads)
    incoming: list[list[Row]] = [[] for _ in loads]
    for move_bin in sorted(bins, key=lambda row: (-row.gain_class, row.lot, row.shard)):
        incoming[move_bin.wanted].append(move_bin)
        loads[move_bin.wanted] += move_bin.size
        loads[move_bin.shard] -= move_bin.size
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > capacities[shard]:
            rejected_bin = incoming[shard].pop()
            loads[shard] -= rejected_bin.size
            loads[rejected_bin.shard] += rejected_bin.size
            shards_to_check.append(rejected_bin.shard)
    return [move_bin for shard_bins in incoming for move_bin in shard_bins], loads


def _fill_shards(
    doc_offsets: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Range-partition documents by cumulative size, equalising the least-loaded shards (water-filling)."""
    sorted_loads = sorted(loads)
    load_sums = list(accumulate(sorted_loads))
    fill_costs = [
        load * n - load_sum
        for n, (load, load_sum) in enumerate(zip(sorted_loads, load_sums), 1)
    ]
    num_filled = bisect_right(fill_costs, total_size)
    target_load = (total_size + load_sums[num_filled - 1]) / num_filled
    upper_bounds = list(accumulate(max(target_load - load, 0.0) for load in loads))
    shard = bisect_right_column(upper_bounds[:-1], F.expr("before + size / 2"))
    return doc_offsets.select("doc_id", "size", shard.alias("shard"))


def _propose_moves(
    assignment: Staged, edges: Staged, num_shards: int, pass_index: int
) -> Staged:
    """Return moves that each reduce the number of cross-shard links, even when all are applied simultaneously."""
    neighbours = edges.frame.join(
        assignment.hinted.selectExpr("doc_id AS neighbour", "shard AS wanted"),
        "neighbour",
    )
    candidates = stage_as_table(
        neighbours.groupBy("doc_id", "wanted")
        .count()
        .join(assignment.hinted, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.expr("max_by(wanted, struct(count, -wanted)) AS wanted"),
            F.expr("max(count) - max(if(wanted = shard, count, 0)) AS gain"),
        )
        .where("gain > 0")
    )
    if not candidates.rows:
        return candidates

    # Neighbours moving to each other's shards would oscillate, so defer the move with the lower gain.
    doc_moves, neighbour_moves = (
        candidates.hinted.selectExpr(
            f"doc_id AS {id_col}",
            f"struct(gain, xxhash64(doc_id), shard, wanted) AS {alias}",
        )
        for id_col, alias in (("doc_id", "own"), ("neighbour", "other"))
    )
    deferred_ids = (
        edges.frame.join(doc_moves, "doc_id")
        .join(neighbour_moves, "neighbour")
        .where("own < other AND (own.wanted = other.shard OR other.wanted = own.shard)")
        .select("doc_id")
        .distinct()
    )
    num_hash_buckets = max(MOVE_BINS // (GAIN_CLASSES * num_shards * num_shards), 1)
    return stage_as_table(
        candidates.frame.join(
            broadcast_if_small(deferred_ids, candidates.rows), "doc_id", "left_anti"
        ).selectExpr(
            "*",
            f"least(int(log2(gain)), {GAIN_CLASSES - 1}) AS gain_class",
            f"pmod(xxhash64(doc_id, {pass_index}), {num_hash_buckets}) AS lot",
        )
    )


def _apply_moves(
    assignment: Staged, moves: Staged, accepted_bins: Sequence[Row]
) -> Staged:
    spark = assignment.frame.sparkSession
    bins = spark.createDataFrame(
        pa.table({name: [row[name] for row in accepted_bins] for name in BIN_KEY})
    )
    accepted_moves = moves.frame.join(
        broadcast_if_small(bins, len(accepted_bins)), BIN_KEY, "left_semi"
    ).select("doc_id", "wanted")
    joined = assignment.frame.join(
        broadcast_if_small(accepted_moves, moves.rows), "doc_id", "left"
    )
    return stage_as_table(
        joined.selectExpr("doc_id", "size", "coalesce(wanted, shard) AS shard")
    )
