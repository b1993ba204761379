"""Exact BM25 ranking of all documents for many query items, using integer arithmetic.

Items are partitioned into blocks of bounded size. Each block's vocabulary is sent to every task, which reduces its
documents to counts of those terms. Once Spark has aggregated the document frequencies, tasks multiply tiles of item
weights by tiles of document impacts (see `score_tiles`) and keep the top k per item. The corpus is never shuffled: only
term counts and each task's top-k results are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgate.llm import score_tiles
from kithgate.llm.batches import sizes_to_offsets, release_memory, slices_by_size
from kithgate.llm.frames import limit_arrow_batches, deduplicate_by_key, sanitize_text
from kithgate.llm.prefix_sums import PrefixSums
from kithgate.llm.score_tiles import (
    TopKAccumulator,
    TermMatrix,
    compute_exact_scores,
    iter_item_tiles,
)
from kithgate.llm.terms import tokenize_terms
from kithgate.plans.joins import union_all
from kithgate.plans.staging import Staged, stage_as_table

# Every non-alphanumeric ASCII character is a term delimiter.
TERM_GAPS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Item text per block, exceeded by at most one item. Each block requires a full scan of the corpus.
ITEM_BYTES_PER_BLOCK = 8 << 20

TEXT_BYTES_PER_CHUNK = 4 << 20

_LEADERS = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 = `k1_tenths` / 10 and b = `b_percent` / 100. Weights are in thousandths, impacts in millionths."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the IDF weight of each term, given its document frequency."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampings(self, lengths: np.ndarray, num_docs: int, terms: int) -> np.ndarray:
        """Return each document's length norm: the term frequency, in thousandths, giving half the maximum impact."""
        scaled_lengths = (
            self.b_percent * length * num_docs // terms for length in lengths.tolist()
        )
        return np.array(
            [
                self.k1_tenths * (100 - self.b_percent + scaled)
                for scaled in scaled_lengths
            ],
            np.int64,
        )

    def impacts(self, counts: np.ndarray, dampings: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies: each term's score contribution per unit of weight."""
        return 1_000_000_000 * counts // (1000 * counts + dampings)


def rank_documents(
    items: DataFrame, docs: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top `k` documents by `text` relevance for each `item_id`, as 1-based `rank`, `doc_id` and `score`.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A term counts once per
    occurrence in the item. Only positive scores are returned, and ties are broken by ascending `doc_id`.

    Texts are never truncated. Null or empty texts have no terms: such items return no results, and such documents are
    excluded from corpus statistics. In both inputs, null ids are dropped and duplicate ids are deduplicated. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batches(docs.sparkSession)
    docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text")),
        "doc_id",
    )
    item_blocks = _assign_blocks(
        deduplicate_by_key(
            items.select("item_id", sanitize_text("text").alias("text")), "item_id"
        )
    )
    candidates = [docs.sparkSession.createDataFrame([], _LEADERS).limit(0)]
    for block_id in item_blocks.observed["blocks"]:
        block = (
            item_blocks.frame.where(F.col("block") == block_id)
            .select("item", "text")
            .toArrow()
        )
        candidates.append(_top_k_per_task(block, docs, k, scoring))
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    )
    top_k = union_all(candidates).withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k.join(item_blocks.frame, "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _assign_blocks(items: DataFrame) -> Staged:
    """Compute each item's cumulative byte offset, which serves as its `item` key and determines its `block`."""
    with_sizes = items.selectExpr(
        "*", "xxhash64(item_id) AS key", "octet_length(text) + 8 AS size", "0 AS line"
    )
    with_offsets = PrefixSums(with_sizes, ["line"], "size").before_each_row(
        "item", "item_id"
    )
    with_blocks = with_offsets.selectExpr(
        "item_id", "text", "item", f"item DIV {ITEM_BYTES_PER_BLOCK} AS block"
    )
    return stage_as_table(with_blocks, blocks="collect_set(block)")


def _top_k_per_task(
    block: pa.Table, docs: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    """Return each task's top `k` documents for every item in a block."""
    item_tokens = tokenize_terms(block["text"].combine_chunks(), TERM_GAPS)
    encoded = item_tokens.spellings.dictionary_encode()
    term_counts = stage_as_table(
        _term_counts(docs, encoded.dictionary), length="sum(length)"
    )
    num_docs = term_counts.rows
    total_terms = term_counts.observed["length"]
    doc_freqs = (
        term_counts.frame.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(encoded.dictionary), np.int64)
    weights[doc_freqs["term"].to_numpy()] = scoring.weights(
        doc_freqs["count"].to_numpy(), num_docs
    )

    rows, terms, term_freqs = _count_term_pairs(
        item_tokens.owners, encoded.indices.to_numpy()
    )
    tiles = list(iter_item_tiles(rows, terms, term_freqs * weights[terms], len(block)))
    keys_by_tile = np.split(
        block["item"].to_numpy(),
        sizes_to_offsets([tile.height for tile in tiles])[1:-1],
    )
    height = score_tiles.DOCUMENTS_PER_TILE

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = [TopKAccumulator(tile.height, k) for tile in tiles]
        for chunk in (
            batch.slice(start, height)
            for batch in batches
            for start in range(0, len(batch), height)
        ):
            text_ids = pc.list_parent_indices(chunk["terms"]).to_numpy()
            dampings = scoring.dampings(
                chunk["length"].to_numpy(), num_docs, total_terms
            )
            values = scoring.impacts(
                chunk["counts"].flatten().to_numpy().astype(np.int64),
                dampings[text_ids],
            )
            impacts = TermMatrix.of(
                text_ids, chunk["terms"].flatten().to_numpy(), values, len(chunk)
            )
            for tile, top_k in zip(tiles, accumulators):
                top_k.offer(
                    compute_exact_scores(tile, impacts), chunk["doc_id"].to_numpy()
                )
        for item_keys, top_k in zip(keys_by_tile, accumulators):
            yield pa.record_batch(
                {
                    "item": item_keys[top_k.rows],
                    "doc_id": top_k.ids,
                    "score": top_k.scores,
                }
            )

    return term_counts.frame.where("size(terms) > 0").mapInArrow(
        search_partition, _LEADERS
    )


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the token count (`length`), in-vocabulary `terms` and their `counts` for each document with tokens."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[span]
                for span in slices_by_size(
                    pc.binary_length(batch["text"]), TEXT_BYTES_PER_CHUNK
                )
            ):
                tokens = tokenize_terms(chunk["text"], TERM_GAPS)
                term_ids = (
                    pc.index_in(tokens.spellings, vocabulary).fill_null(-1).to_numpy()
                )
                text_ids, terms, counts = _count_term_pairs(
                    tokens.owners[term_ids >= 0], term_ids[term_ids >= 0]
                )
                offsets = sizes_to_offsets(
                    np.bincount(text_ids, minlength=len(chunk))
                ).astype(np.int32)
                lengths = np.bincount(tokens.owners, minlength=len(chunk))
                columns = {
                    "doc_id": chunk["doc_id"],
                    "length": lengths,
                    "terms": pa.ListArray.from_arrays(offsets, terms),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
                yield pa.record_batch(columns).filter(lengths > 0)
        release_memory()

    return docs.mapInArrow(
        count_terms, "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _count_term_pairs(
    text_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, term) pairs in sorted order, with their counts."""
    pairs, counts = np.unique(text_ids << 32 | terms, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts
