"""Arrow and NumPy helpers for processing batches inside a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit number nearest to 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

SPACE = ord(" ")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slices_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices totalling about `target_size` each. An oversized row is not split."""
    chunk_ids = sizes_to_offsets(sizes.to_numpy() + 1)[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_chunks(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Split text batches into chunks of about `target_bytes`, so that working memory is independent of batch size."""
    for texts in batches:
        for chunk in slices_by_size(pc.binary_length(texts), target_bytes):
            yield texts[chunk]
        release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers, which would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, in which every input bit affects every output bit."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text and pad both ends with a space; return the code points and the text index of each."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )


def build_alphabet(code_points: np.ndarray) -> np.ndarray:
    """Return every character up to the highest of `code_points`, for building lookup tables indexed by code point."""
    return np.arange(code_points.max(initial=SPACE) + 1, dtype=np.uint32).view("U1")
