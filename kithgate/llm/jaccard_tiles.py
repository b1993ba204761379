"""Compare the shingle sets in a tile: filter pairs by bitmap signature, then verify the exact overlap."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from kithgate.llm.batches import sizes_to_offsets

# At this size and a threshold of 0.8, false positives are limited to pairs within about 0.01 of the threshold.
BITS_PER_SHINGLE = 8


class Tile:
    """Similarly sized sets from one slice (all pairs are compared) or two (only cross-slice pairs are compared).

    Each shingle flips one bit of its set's signature. Each bit in which two signatures differ implies a shingle in
    only one of the sets, so the Hamming distance gives an upper bound on their overlap (Sandes, Teodoro and Melo,
    2020). Rows are ordered with the most typical set first, since it tends to connect all the others in one pass.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        sets = [
            np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        num_words = -(-BITS_PER_SHINGLE * int(sizes.max()) // 64)
        bits = (np.concatenate(sets) >> np.uint64(16)).astype(np.int64) % (
            64 * num_words
        )
        signatures = np.zeros(len(sets) * num_words, np.uint64)
        word_indices = np.repeat(np.arange(len(sets)) * num_words, sizes) + (bits >> 6)
        np.bitwise_xor.at(
            signatures, word_indices, np.uint64(1) << (bits & 63).astype(np.uint64)
        )
        typicality = (
            np.add.reduceat(np.bincount(bits)[bits], sizes_to_offsets(sizes)[:-1])
            / sizes
        )
        order = np.lexsort([rows["doc_id"].to_numpy(), -typicality])

        self._threshold = threshold
        self._sets = [sets[row] for row in order]
        self._sizes = sizes[order]
        self._signatures = signatures.reshape(-1, num_words)[order]
        self._blocks, self._ids, self._slices, self._labels = (
            rows[name].to_numpy()[order]
            for name in ("block", "doc_id", "slice", "label")
        )
        self._is_one_slice = rows["low_slice"][0] == rows["high_slice"][0]

    def links(self) -> pa.Table:
        """Return all matching pairs with their intersection and union sizes."""
        matches = [
            (
                *sorted(self._ids[[row, other]]),
                overlap,
                self._sizes[row] + self._sizes[other] - overlap,
            )
            for row in range(len(self._ids))
            for other in self._within_bound(row, self._opposite(row))
            if self._is_enough(overlap := self._overlap(row, other), row, other)
        ]
        columns = np.array(matches, np.int64).reshape(-1, 4).T
        return pa.table(
            list(columns), ["doc_id", "other_id", "intersection_size", "union_size"]
        )

    def merged_labels(self) -> pa.Table:
        """Return each document's new `label`, taken from the most typical document known to be connected to it.

        Already connected pairs are skipped, so n near-duplicates cost about n exact comparisons.
        """
        _, first_indices, inverse = np.unique(
            self._labels, return_index=True, return_inverse=True
        )
        roots = first_indices[inverse]
        for row in range(len(roots) - 1):
            others = self._opposite(row)
            for other in self._within_bound(row, others[roots[others] != roots[row]]):
                new_root, old_root = sorted((roots[row], roots[other]))
                if new_root != old_root and self._is_enough(
                    self._overlap(row, other), row, other
                ):
                    roots[roots == old_root] = new_root
            if not roots.any():
                break
        doc_columns = {
            "block": self._blocks,
            "doc_id": self._ids,
            "n_shingles": self._sizes,
        }
        return pa.table(
            {**doc_columns, "old_label": self._labels, "label": self._labels[roots]}
        )

    def overlap_bounds(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap of `row` with each of `others`, based on set sizes and signatures."""
        distances = np.bitwise_count(
            self._signatures[others] ^ self._signatures[row]
        ).sum(axis=1, dtype=np.int64)
        size = self._sizes[row]
        other_sizes = self._sizes[others]
        return np.minimum(
            (size + other_sizes - distances) // 2, np.minimum(size, other_sizes)
        )

    def _opposite(self, row: int) -> np.ndarray:
        later_rows = np.arange(row + 1, len(self._ids))
        return (
            later_rows
            if self._is_one_slice
            else later_rows[self._slices[later_rows] != self._slices[row]]
        )

    def _within_bound(self, row: int, others: np.ndarray) -> list[int]:
        return others[
            self._is_enough(self.overlap_bounds(row, others), row, others)
        ].tolist()

    def _overlap(self, row: int, other: int) -> int:
        left, right = self._sets[row], self._sets[other]
        return np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )

    def _is_enough(self, overlaps, row: int, others):
        union_sizes = self._sizes[row] + self._sizes[others] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
