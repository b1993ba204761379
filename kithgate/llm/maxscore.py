"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Items and queries are sparse vectors: parallel arrays of `terms` and integer `weights`, which may be negative.
Items are hash-partitioned into shards and queries into blocks, and each (shard, block) tile is searched by one task.
The task indexes its shard in segments. In each segment, query terms are sorted by their score upper bound. Terms whose
combined bounds cannot exceed the current k-th best score are non-essential. Only the essential terms' postings are
traversed; the others are probed for the remaining candidates. The per-shard results are then merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgate.llm.frames import deduplicate_by_key
from kithgate.plans.staging import Staged, stage_as_table

POSTINGS_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 4_096

# Pruning cannot start until there is a score threshold, so segments start small and then grow.
FIRST_SEGMENT_SIZE = 512
SEGMENT_GROWTH_FACTOR = 32


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Convert dense vectors to `id`, `terms` and `weights`, with one term of weight `floor(scale * x)` per dimension.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    typed = vectors.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return typed.where("forall(vector, x -> abs(x) < double('inf'))").selectExpr(
        "id",
        "transform(vector, (x, dimension) -> bigint(dimension)) AS terms",
        f"transform(vector, x -> floor({scale} * x)) AS weights",
    )


def top_k(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    postings_per_shard: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return up to `k` top-scoring items per query as `query_id`, one-based `rank`, `item_id` and `score`.

    Both inputs need an integer `id`, `terms` and `weights`; other columns are ignored. Ties go to the smaller id.
    Missing terms have weight 0, so an item with no matching terms scores 0. Weights of duplicate terms are summed.
    Rows with any null or with mismatched array lengths are dropped, and rows are deduplicated by id.
    `skip_own_id` excludes the item with the same id as the query. Returned scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    item_table = _stage_valid_vectors(items)
    query_table = _stage_valid_vectors(queries)
    shards = max(ceil(item_table.observed["postings"] / postings_per_shard), 1)
    cores = items.sparkSession.sparkContext.defaultParallelism
    blocks = ceil(
        max(
            query_table.rows / QUERIES_PER_BLOCK,
            query_table.observed["postings"] / postings_per_shard,
            cores / shards,
        )
    )
    item_shards = item_table.frame.selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {shards})) AS shard",
        f"explode(sequence(0, {blocks - 1})) AS block",
    )
    query_blocks = query_table.frame.selectExpr(
        "*",
        f"explode(sequence(0, {shards - 1})) AS shard",
        f"int(pmod(xxhash64(id), {blocks})) AS block",
    )
    grouped_inputs = (
        df.withColumn("tile", F.expr(f"bigint(shard) * {blocks} + block"))
        .withColumn(
            "task", F.expr(f"int(tile % {_task_count(shards * blocks, cores)})")
        )
        .repartitionById(_task_count(shards * blocks, cores), "task")
        .groupBy("task", "tile")
        for df in (item_shards, query_blocks)
    )
    candidates = (
        next(grouped_inputs)
        .cogroup(next(grouped_inputs))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, skip_own_id),
            "query_id long, item_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "item_id", "score").where(
        F.col("rank") <= k
    )


class Segment:
    """An inverted index over items sorted by id, with each term's minimum and maximum weight.

    `postings_read` counts the postings that searches have traversed or probed.
    """

    def __init__(self, items: pa.Table):
        self.ids = items["id"].to_numpy()
        self.postings_read = 0
        term_lists = items["terms"].combine_chunks()
        order = np.argsort(term_lists.flatten().to_numpy(), kind="stable")
        terms, rows = (
            term_lists.flatten().to_numpy()[order],
            term_lists.value_parent_indices().to_numpy()[order],
        )
        weights = items["weights"].combine_chunks().flatten().to_numpy()[order]
        pair_starts = np.flatnonzero(_change_mask(terms) | _change_mask(rows))
        terms, self._rows, self._weights = (
            terms[pair_starts],
            rows[pair_starts],
            np.add.reduceat(weights, pair_starts),
        )
        term_starts = np.flatnonzero(_change_mask(terms))
        self._lists = {
            term: (slice(start, end), min(min_weight, 0), max(max_weight, 0))
            for term, start, end, min_weight, max_weight in zip(
                terms[term_starts].tolist(),
                term_starts.tolist(),
                [*term_starts[1:].tolist(), len(terms)],
                np.minimum.reduceat(self._weights, term_starts).tolist(),
                np.maximum.reduceat(self._weights, term_starts).tolist(),
            )
        }

    def search(
        self, terms: list[int], weights: list[int], threshold: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of items scoring above `threshold`, or of all items if it is None."""
        cursors, score_range = [], 0
        for term, weight in zip(terms, weights):
            if weight and term in self._lists:
                postings, min_weight, max_weight = self._lists[term]
                cursors.append(
                    (max(weight * min_weight, weight * max_weight), weight, postings)
                )
                score_range += abs(weight) * (max_weight - min_weight)
        # Fall back to arbitrary-precision Python integers if a partial score could overflow 64 bits.
        item_weights = (
            self._weights
            if score_range + abs(threshold or 0) < 1 << 62
            else self._weights.astype(object)
        )

        essential = sorted(cursors, key=lambda cursor: -cursor[0])
        non_essential, remaining_bound = [], 0
        while (
            essential
            and threshold is not None
            and remaining_bound + essential[-1][0] <= threshold
        ):
            non_essential.append(essential.pop())
            remaining_bound += non_essential[-1][0]

        scores = np.zeros(len(self.ids), item_weights.dtype)
        for _, weight, postings in essential:
            posting_rows = self._rows[postings]
            scores[
                slice(None) if len(posting_rows) == len(scores) else posting_rows
            ] += (weight * item_weights[postings])
            self.postings_read += len(posting_rows)
        if threshold is None:
            return self.ids, scores

        candidate_rows = np.flatnonzero(scores > threshold - remaining_bound)
        scores = scores[candidate_rows]
        while non_essential and len(candidate_rows):
            term_bound, weight, postings = non_essential.pop()
            remaining_bound -= term_bound
            scores += weight * self._probe(
                self._rows[postings], item_weights[postings], candidate_rows
            )
            competitive = np.flatnonzero(scores > threshold - remaining_bound)
            candidate_rows = candidate_rows[competitive]
            scores = scores[competitive]
        return self.ids[candidate_rows], scores

    def _probe(
        self, posting_rows: np.ndarray, weights: np.ndarray, candidate_rows: np.ndarray
    ) -> np.ndarray:
        self.postings_read += len(candidate_rows)
        if len(posting_rows) == len(self.ids):
            return weights[candidate_rows]
        positions = np.minimum(
            np.searchsorted(posting_rows, candidate_rows), len(posting_rows) - 1
        )
        return np.where(
            posting_rows[positions] == candidate_rows, weights[positions], 0
        )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    items = shard.sort_by("id")
    segments = []
    segment_size = FIRST_SEGMENT_SIZE
    while len(items) and len(query_block):
        segments.append(Segment(items.slice(0, segment_size)))
        items = items.slice(min(segment_size, len(items)))
        segment_size = segment_size * SEGMENT_GROWTH_FACTOR

    results = []
    for query in query_block.to_pylist():
        top_hits: list[tuple[int, int]] = []
        for segment in segments:
            # Later segments have larger ids, so an item that ties with the k-th best loses the tie-break.
            ids, scores = segment.search(
                query["terms"],
                query["weights"],
                -top_hits[-1][0] if len(top_hits) == k else None,
            )
            if skip_own_id:
                ids, scores = ids[ids != query["id"]], scores[ids != query["id"]]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            top_hits = sorted(
                [
                    *top_hits,
                    *zip((-scores[top_indices]).tolist(), ids[top_indices].tolist()),
                ]
            )[:k]
        results += [
            (query["id"], item_id, -neg_score) for neg_score, item_id in top_hits
        ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        ["query_id", "item_id", "score"],
    )


def _stage_valid_vectors(vectors: DataFrame) -> Staged:
    typed = vectors.selectExpr(
        "bigint(id) AS id",
        "CAST(terms AS array<bigint>) AS terms",
        "CAST(weights AS array<bigint>) AS weights",
    )
    valid = typed.where(
        "size(terms) = size(weights) AND NOT exists(concat(terms, weights), value -> value IS NULL)"
    )
    staged = stage_as_table(valid, postings="zeroifnull(sum(size(terms) + 1))")
    return Staged(deduplicate_by_key(staged.frame, "id"), staged.rows, staged.observed)


def _task_count(num_tiles: int, num_cores: int) -> int:
    """Derive the task count from the tile count rather than shuffle size, since tiles are small but compute-heavy."""
    return min(num_tiles, 16 * num_cores)


def _change_mask(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
