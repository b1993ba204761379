"""Tokenize texts into lowercase terms within a task, without allocating a Python object per term."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgate.llm.batches import sizes_to_offsets, mix64

# Lookup table with a pseudorandom value for each byte at each position modulo 16.
_BYTE_HASHES = mix64(np.arange(1, 16 * 256 + 1, dtype=np.uint64))

_IN_TERM, _GAP, _STOP = range(3)


@dataclass(frozen=True)
class Terms:
    """The terms of a batch of texts in order, each with its source text index and an end-of-segment flag."""

    spellings: pa.Array
    owners: np.ndarray
    ends_piece: np.ndarray


def tokenize_terms(
    texts: pa.Array, word_delimiters: bytes, segment_delimiters: bytes = b""
) -> Terms:
    """Split texts into ASCII-lowercased terms on any of the ASCII `word_delimiters` and `segment_delimiters`.

    A segment ends at a segment delimiter or at the end of its text.
    """
    class_lookup = np.full(256, _IN_TERM, np.uint8)
    class_lookup[list(word_delimiters)], class_lookup[list(segment_delimiters)] = (
        _GAP,
        _STOP,
    )
    data, text_offsets = _utf8_bytes_and_offsets(pc.ascii_lower(texts))
    byte_classes = class_lookup.take(data)
    in_term = byte_classes == _IN_TERM
    is_boundary = np.diff(in_term, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_term = in_term[boundaries[:-1]]
    starts = boundaries[:-1][is_term]
    lengths = np.diff(boundaries)[is_term]

    first_terms = np.searchsorted(starts, text_offsets)
    starts_segment = np.zeros(len(starts) + 1, bool)
    starts_segment[first_terms] = starts_segment[
        np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
    ] = True
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data[in_term]),
    ]
    terms = pa.Array.from_buffers(pa.string(), len(starts), buffers)
    return Terms(
        terms,
        np.repeat(np.arange(len(texts)), np.diff(first_terms)),
        starts_segment[1:],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string deterministically across tasks. Suitable for partitioning, but not as a unique key."""
    data, offsets = _utf8_bytes_and_offsets(strings)
    positions = np.arange(len(data), dtype=np.int32) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(_BYTE_HASHES.take((positions & 15) << 8 | data)),
        ]
    )
    return mix64(np.diff(prefix_sums[offsets]))


def _utf8_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated UTF-8 bytes, and their start offsets followed by the final end offset."""
    strings = strings.cast(pa.string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
