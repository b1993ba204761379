"""Postings packed into one row per bucket, so that Spark shuffles a few bytes per posting instead of a full row.

Document ids are delta-encoded in `steps`, one byte each. At the start of each row, and when a delta does not fit,
the byte is `DELTA_ESCAPE` and the absolute id is stored in `jumps`. Rows can therefore be decoded in any order,
and closely spaced ids take one byte each, regardless of how many buckets they span.
"""

import numpy as np
import pyarrow as pa

DELTA_ESCAPE = 255

POSTING_SCHEMA = "bucket int, steps binary, jumps binary"


def pack_by_bucket(
    buckets: np.ndarray, doc_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack document ids and any extra columns into one row per `bucket`, preserving input order within each bucket."""
    downcast_buckets = buckets.astype(np.min_scalar_type(int(buckets.max(initial=0))))
    order = np.argsort(downcast_buckets, kind="stable")
    sorted_buckets = downcast_buckets[order].astype(np.int32)
    ids = doc_ids[order]
    bucket_starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    offsets = np.append(bucket_starts, len(order))

    # Negative deltas become large values when viewed as unsigned, so they are escaped too.
    deltas = np.minimum(np.diff(ids, prepend=0).view(np.uint64), DELTA_ESCAPE).astype(
        np.uint8
    )
    deltas[bucket_starts] = DELTA_ESCAPE
    escapes = np.flatnonzero(deltas == DELTA_ESCAPE)
    return pa.table(
        {
            "bucket": sorted_buckets[bucket_starts],
            "steps": _to_binary_array(deltas, offsets),
            "jumps": _to_binary_array(ids[escapes], np.searchsorted(escapes, offsets)),
            **{
                name: _to_binary_array(values[order], offsets)
                for name, values in columns.items()
            },
        }
    )


def unpack_values(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column produced by `pack_by_bucket` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def unpack_ids(rows: pa.Table) -> np.ndarray:
    """Decode the document ids from rows produced by `pack_by_bucket`."""
    deltas = unpack_values(rows["steps"], np.uint8)
    cumsum = np.cumsum(deltas, dtype=np.int64)
    escapes = np.flatnonzero(deltas == DELTA_ESCAPE)
    return cumsum + np.repeat(
        unpack_values(rows["jumps"], np.int64) - cumsum[escapes],
        np.diff(escapes, append=len(deltas)),
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )
