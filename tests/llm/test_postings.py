import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kithgate.llm.postings import pack_by_bucket, unpack_values, unpack_ids

IDS = st.integers(-300, 300) | st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2, 70_000]), IDS)))
@example([(0, doc_id) for doc_id in (0, 254, 509, 765, 765, 2**63 - 1, -(2**63))])
def test_ids_and_values_round_trip_regardless_of_row_order(postings):
    buckets, ids = np.array(postings, np.int64).reshape(-1, 2).T
    packed = pack_by_bucket(buckets, ids, places=np.arange(len(ids))).sort_by(
        [("bucket", "descending")]
    )
    positions = unpack_values(packed["places"], np.int64)
    assert positions.tolist() == np.argsort(-buckets, kind="stable").tolist()
    assert (
        unpack_ids(pa.concat_tables([packed, packed])).tolist()
        == 2 * ids[positions].tolist()
    )


@pytest.mark.parametrize("buckets", [10, 3_000])
def test_dense_ids_compress_to_about_one_byte_each_regardless_of_bucket_count(buckets):
    ids = np.repeat(10**12 + np.arange(1_000), 400)
    packed = pack_by_bucket(
        np.random.default_rng(0).integers(0, buckets, len(ids)), ids
    )
    assert packed.nbytes < 1.2 * len(ids)
