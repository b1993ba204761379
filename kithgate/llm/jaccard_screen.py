"""Prefilter multi-slice blocks with short signatures before shuffling full shingle sets to tiles.

Templated pages share all their shingles with many other pages without matching any, so no choice of rare shingles
separates them. A signature of one or two bits per shingle does. As in `jaccard_tiles`, it gives an upper bound on the
overlap, so there are no false negatives, but it is small enough for one task to compare two groups of several slices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgate.llm.batches import sizes_to_offsets
from kithgate.llm.jaccard_tiles import BITS_PER_SHINGLE

SLICES_PER_GROUP = 8

# Unrelated signatures differ in half their bits, which at this size is at least twice the distance a match allows.
BITS_PER_DIFFERENCE = 4

# Signatures compared against a slice at a time, chosen so the working set fits in the CPU cache.
ROWS_PER_CHUNK = 32

PLACEMENT_SCHEMA = "block long, doc_id long, label long, slice int, wanted int"


def compute_short_signature(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a set's signature as 64-bit words. The length is a power of two, so it XOR-folds to any shorter one."""
    min_bits = len(shingles) * min(
        BITS_PER_DIFFERENCE * (1 - threshold) / threshold, BITS_PER_SHINGLE
    )
    num_bits = 1 << (max(ceil(min_bits), 64) - 1).bit_length()
    flips = np.bincount(
        (shingles >> np.uint64(24)).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(flips & 1).view(np.int64)


def find_candidate_slices(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one row per document and slice (`wanted`) that may contain a match with a different label.

    Given two slice groups, only cross-group pairs are screened. Output size scales with documents, not with pairs.
    """
    rows = rows.sort_by("slice").combine_chunks()
    is_single_group = rows["low_sheet"][0] == rows["high_sheet"][0]
    slices = list(_iter_slices(rows, threshold))
    has_candidate = np.zeros((len(slices), len(rows)), bool)
    for (left_idx, left), (right_idx, right) in combinations_with_replacement(
        enumerate(slices), 2
    ):
        if (
            is_single_group
            or left.number // SLICES_PER_GROUP != right.number // SLICES_PER_GROUP
        ):
            left_mask, right_mask = left.against(right)
            has_candidate[right_idx, left.rows] |= left_mask
            has_candidate[left_idx, right.rows] |= right_mask
    slice_indices, row_indices = np.nonzero(has_candidate)
    slice_ids = np.array([slice_.number for slice_ in slices], np.int32)
    placements = rows.select(["block", "doc_id", "label", "slice"]).take(row_indices)
    return placements.append_column("wanted", pa.array(slice_ids[slice_indices]))


@dataclass(frozen=True)
class _Slice:
    """Signatures in word-major order. Two matching sets differ by at most the sum of their `allowances`."""

    number: int
    rows: slice
    words: np.ndarray
    allowances: np.ndarray
    labels: np.ndarray

    def against(self, other: "_Slice") -> tuple[np.ndarray, np.ndarray]:
        """Return a mask per slice of the documents within the bound of a differently labelled one in the other."""
        self_mask = np.zeros(len(self.labels), bool)
        other_mask = np.zeros(len(other.labels), bool)
        for start in range(0, len(self_mask), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            slack = self.allowances[chunk, None] + other.allowances
            for self_word, other_word in zip(self.words[:, chunk, None], other.words):
                slack -= np.bitwise_count(self_word ^ other_word)
            if slack.max() >= 0:
                is_candidate = (slack >= 0) & (self.labels[chunk, None] != other.labels)
                self_mask[chunk] = is_candidate.any(axis=1)
                other_mask |= is_candidate.any(axis=0)
        return self_mask, other_mask


def _iter_slices(rows: pa.Table, threshold: Fraction) -> Iterator[_Slice]:
    """Yield each slice of `rows`, which must be sorted by slice, with signatures XOR-folded to the shortest width."""
    lengths = pc.list_value_length(rows["signature"]).to_numpy()
    width = lengths.min()
    segments = (
        pc.list_flatten(rows["signature"]).to_numpy().view(np.uint64).reshape(-1, width)
    )
    words = np.ascontiguousarray(
        np.bitwise_xor.reduceat(segments, sizes_to_offsets(lengths // width)[:-1]).T
    )
    diff_ratio = (1 - threshold) / (1 + threshold)
    allowances = (
        -(
            -rows["n_shingles"].to_numpy()
            * diff_ratio.numerator
            // diff_ratio.denominator
        )
    ).astype(np.int32)
    labels = rows["label"].to_numpy()
    for slice_id, start, count in zip(
        *np.unique(rows["slice"].to_numpy(), return_index=True, return_counts=True)
    ):
        span = slice(start, start + count)
        yield _Slice(slice_id, span, words[:, span], allowances[span], labels[span])
