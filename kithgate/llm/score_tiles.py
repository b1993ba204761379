"""Exact integer scoring of items against documents using tiled dense matrix multiplication.

BLAS multiplies doubles, which represent integers exactly only below 2**53. Each tile therefore has at most 2**11 terms,
impacts are below 2**20, and weights are processed 22 bits at a time. This keeps every partial sum below 2**53,
regardless of the BLAS summation order. Tile products are accumulated as 64-bit integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from kithgate.llm.batches import sizes_to_offsets

ITEMS_PER_TILE = 64
DOCUMENTS_PER_TILE = 512

TERM_BITS = 11
IMPACT_BITS = 20
WEIGHT_BITS = 53 - TERM_BITS - IMPACT_BITS


@dataclass(frozen=True)
class TermMatrix:
    """A sparse item-term or document-term matrix with `height` rows, in coordinate (COO) format sorted by term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of(
        cls, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, height: int
    ) -> "TermMatrix":
        """Build a matrix from entries in any order."""
        order = np.argsort(terms)
        return cls(rows[order], terms[order], values[order], height)

    def dense(self, vocabulary: np.ndarray, kind: type) -> np.ndarray:
        """Return a dense, transposed tile with one row per `vocabulary` term and one column per matrix row."""
        starts, ends = (
            np.searchsorted(self.terms, vocabulary, side) for side in ("left", "right")
        )
        tile_rows = np.repeat(np.arange(len(vocabulary)), ends - starts)
        entry_indices = (
            np.arange(len(tile_rows))
            + (starts - sizes_to_offsets(ends - starts)[:-1])[tile_rows]
        )
        tile = np.zeros((len(vocabulary), self.height), kind)
        tile[tile_rows, self.rows[entry_indices]] = self.values[entry_indices]
        return tile


def compute_exact_scores(weights: TermMatrix, impacts: TermMatrix) -> np.ndarray:
    """Compute the item-by-document score matrix. Tiles include only terms that occur in an item, to stay compact."""
    scores = np.zeros((weights.height, impacts.height), np.int64)
    vocabulary = weights.terms[np.flatnonzero(np.diff(weights.terms, prepend=-1))]
    for start in range(0, len(vocabulary), 1 << TERM_BITS):
        terms = vocabulary[start : start + (1 << TERM_BITS)]
        item_tile = weights.dense(terms, np.int64).T
        doc_tile = impacts.dense(terms, np.float64)
        for shift in range(0, int(item_tile.max()).bit_length(), WEIGHT_BITS):
            weight_chunk = (item_tile >> shift) & ((1 << WEIGHT_BITS) - 1)
            scores += (weight_chunk.astype(np.float64) @ doc_tile).astype(
                np.int64
            ) << shift
    return scores


class TopKAccumulator:
    """Tracks the top `k` documents with a positive score for each item. Ties go to the smaller id."""

    def __init__(self, num_items: int, k: int):
        self.rows, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))
        self._bars = np.ones(num_items, np.int64)
        self._k = k

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile of scores into the top k. Scores equal to the k-th best stay candidates, so only ids break ties."""
        if len(doc_ids) > self._k:
            self._bars = np.maximum(
                self._bars, np.partition(scores, -self._k)[:, -self._k]
            )
        rows, columns = np.nonzero(scores >= self._bars[:, None])
        rows, doc_ids, scores = (
            np.concatenate(pair)
            for pair in (
                (self.rows, rows),
                (self.ids, doc_ids[columns]),
                (self.scores, scores[rows, columns]),
            )
        )
        order = np.lexsort((doc_ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) + 1
        top_indices = order[ranks <= self._k]
        kth_indices = order[ranks == self._k]
        self.rows, self.ids, self.scores = (
            rows[top_indices],
            doc_ids[top_indices],
            scores[top_indices],
        )
        self._bars[rows[kth_indices]] = scores[kth_indices]


def iter_item_tiles(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, num_items: int
) -> Iterator[TermMatrix]:
    """Split item weights into matrices of up to `ITEMS_PER_TILE` rows. Entries must be sorted by row."""
    for start in range(0, num_items, ITEMS_PER_TILE):
        entries = slice(*np.searchsorted(rows, [start, start + ITEMS_PER_TILE]))
        yield TermMatrix.of(
            rows[entries] - start,
            terms[entries],
            weights[entries],
            min(ITEMS_PER_TILE, num_items - start),
        )
