"""Build word shingle sets and find the rarest shingles in each set by corpus-wide document frequency."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.llm.batches import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    release_memory,
    slices_by_size,
    iter_text_chunks,
)
from kithgate.llm.frames import limit_arrow_batches, get_shuffle_partitions
from kithgate.llm.postings import (
    POSTING_SCHEMA,
    pack_by_bucket,
    unpack_values,
    unpack_ids,
)
from kithgate.plans.staging import stage_as_table

TEXT_BYTES_PER_CHUNK = 4 << 20
POSTINGS_PER_BUCKET = 2_000_000

# A token packs a shingle's bucket above its low 32 bits. A rank packs the shingle's log count above its token.
TOKEN_BITS = 56
MAX_BUCKETS = 1 << (TOKEN_BITS - 32)

# Shingles that occur at least this often in a chunk are counted map-side. Those with high total counts are hot
# keys: a bounded list of them is broadcast, so that their postings are never shuffled to a single task.
TALLIED_FROM = 3
HOT_FROM = 1_000
MAX_HOT_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words produces one
    shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = tokens.value_parent_indices().to_numpy()[is_word]
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * (width - 1)] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= GOLDEN_RATIO_64
    ends = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _sorted_distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


class ShingledCorpus:
    """Shingle sets for `texts`, which must have a unique `doc_id` and a non-null `text`.

    The sets are several times larger than the compressed texts, so they are recomputed on demand.
    `profiles` holds each document's `n_shingles` and a 128-bit `digest` of its set.
    """

    def __init__(self, texts: DataFrame, width: int):
        limit_arrow_batches(texts.sparkSession)
        self._texts = texts
        self._width = width
        corpus_stats = stage_as_table(
            texts.mapInArrow(
                lambda batches: _compute_profiles_and_counts(batches, width),
                "doc_id long, n_shingles long, digest binary, shingle long, tally long",
            ),
            postings="zeroifnull(sum(n_shingles))",
        )
        self.profiles = corpus_stats.frame.where("doc_id IS NOT NULL").select(
            "doc_id", "n_shingles", "digest"
        )
        self._tallies = (
            corpus_stats.frame.where("shingle IS NOT NULL")
            .groupBy("shingle")
            .agg(F.sum("tally").alias("tally"))
        )
        self._postings = corpus_stats.observed["postings"]

    def sets_of(self, doc_ids: DataFrame) -> DataFrame:
        """Return the sorted `shingles` of the given documents, packed into one binary value per document."""
        width = self._width

        @F.arrow_udf("binary")
        def pack_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK):
                yield pa.array(
                    [shingles.tobytes() for shingles in shingle_sets(texts, width)],
                    pa.binary(),
                )

        return self._texts.join(doc_ids, "doc_id", "left_semi").select(
            "doc_id", pack_shingles("text").alias("shingles")
        )

    def rare_prefixes(self, doc_sizes: DataFrame, threshold: Fraction) -> DataFrame:
        """Return a token `prefix` for each document (`doc_id`, `n_shingles`) that overlaps any similar document's.

        This is prefix filtering: with shingles ordered by ascending frequency, two sets whose similarity reaches
        `threshold` share a shingle in the first `1 - threshold` of each (Chaudhuri, Ganti and Kaushik, 2006).
        Shingles that occur once sort first and can be omitted, so most documents have no prefix and no output row.
        Token collisions only add candidates.
        """
        width = self._width
        num_partitions = get_shuffle_partitions(doc_sizes)
        buckets = min(
            num_partitions
            * max(ceil(self._postings / POSTINGS_PER_BUCKET / num_partitions), 1),
            MAX_BUCKETS,
        )
        hot_shingles = self._tallies.where(f"tally >= {HOT_FROM}").orderBy(
            F.desc("tally"), "shingle"
        )
        hot_broadcast = doc_sizes.sparkSession.sparkContext.broadcast(
            hot_shingles.limit(MAX_HOT_SHINGLES).toArrow()
        )

        def group_by_bucket(rows: DataFrame):
            return rows.repartitionById(num_partitions, "bucket").groupBy("bucket")

        postings = self._texts.mapInArrow(
            lambda batches: _route_shingles(
                batches, width, buckets, hot_broadcast.value
            ),
            f"{POSTING_SCHEMA}, codes binary, ranks binary",
        )
        ranked_postings = group_by_bucket(postings).applyInArrow(
            lambda rows: _rank_shared_shingles(rows, buckets),
            f"{POSTING_SCHEMA}, ranks binary",
        )
        bucketed_docs = doc_sizes.select(
            "doc_id",
            "n_shingles",
            _doc_bucket(F.col("doc_id"), buckets).cast("int").alias("bucket"),
        )
        return (
            group_by_bucket(bucketed_docs)
            .cogroup(group_by_bucket(ranked_postings))
            .applyInArrow(
                lambda docs, bucket_postings: _extract_prefixes(
                    docs, bucket_postings, threshold
                ),
                "doc_id long, n_shingles long, prefix array<long>",
            )
        )


def _iter_shingle_chunks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for chunk_slice in slices_by_size(
            pc.binary_length(batch["text"]), TEXT_BYTES_PER_CHUNK
        ):
            yield batch["doc_id"][chunk_slice], shingle_sets(
                batch["text"][chunk_slice], width
            )
        release_memory()


def _compute_profiles_and_counts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, sets in _iter_shingle_chunks(batches, width):
        profiles = {
            "doc_id": doc_ids,
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        }
        shingles, counts = np.unique(
            np.concatenate(sets).view(np.int64), return_counts=True
        )
        is_frequent = counts >= TALLIED_FROM
        yield from _union_tables(
            pa.table(profiles),
            pa.table({"shingle": shingles[is_frequent], "tally": counts[is_frequent]}),
        )


def _route_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot_shingles: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Route shingles to hash buckets for counting. Hot shingles are ranked map-side and routed by document instead."""
    for doc_ids, sets in _iter_shingle_chunks(batches, width):
        id_order = np.argsort(doc_ids.to_numpy())
        shingles = np.concatenate([sets[row] for row in id_order]).view(np.int64)
        posting_doc_ids = np.repeat(
            doc_ids.to_numpy()[id_order], [len(sets[row]) for row in id_order]
        )
        bucket_ids = (shingles >> 32) % buckets
        codes = shingles.astype(np.uint32)
        hot_indices = pc.index_in(shingles, hot_shingles["shingle"])
        is_hot = hot_indices.is_valid().to_numpy(zero_copy_only=False)
        ranks = _rank(
            hot_shingles["tally"].take(hot_indices.drop_null()).to_numpy(),
            bucket_ids[is_hot],
            codes[is_hot],
        )
        yield from _union_tables(
            pack_by_bucket(
                bucket_ids[~is_hot], posting_doc_ids[~is_hot], codes=codes[~is_hot]
            ),
            pack_by_bucket(
                _doc_bucket(posting_doc_ids[is_hot], buckets),
                posting_doc_ids[is_hot],
                ranks=ranks,
            ),
        )


def _rank_shared_shingles(rows: pa.Table, buckets: int) -> pa.Table:
    """Count one bucket's shingles and route the ranks of those occurring more than once to their documents' buckets."""
    is_ranked = rows["ranks"].is_valid()
    unranked = rows.filter(pc.invert(is_ranked))
    codes = unpack_values(unranked["codes"], np.uint32)
    indexed_codes = np.sort(codes.astype(np.int64) << 31 | np.arange(len(codes)))
    counts = np.diff(
        np.flatnonzero(np.diff(indexed_codes >> 31, prepend=-1, append=-2))
    )
    shared_indices = indexed_codes[np.repeat(counts > 1, counts)] & ((1 << 31) - 1)
    ranks = _rank(
        np.repeat(counts[counts > 1], counts[counts > 1]),
        rows["bucket"][0].as_py(),
        codes[shared_indices],
    )
    input_order = np.argsort(shared_indices)
    doc_ids = unpack_ids(unranked)[shared_indices[input_order]]
    ranked = pack_by_bucket(
        _doc_bucket(doc_ids, buckets), doc_ids, ranks=ranks[input_order]
    )
    return pa.concat_tables(
        [ranked, rows.filter(is_ranked).drop_columns("codes").cast(ranked.schema)]
    )


def _extract_prefixes(
    docs: pa.Table, ranked_postings: pa.Table, threshold: Fraction
) -> pa.Table:
    sizes = docs["n_shingles"].to_numpy()
    doc_indices = (
        pc.index_in(unpack_ids(ranked_postings), docs["doc_id"])
        .fill_null(len(docs))
        .to_numpy()
    )
    ranks = unpack_values(ranked_postings["ranks"], np.int64)[
        np.argsort(doc_indices, kind="stable")
    ]
    offsets = sizes_to_offsets(
        np.bincount(doc_indices, minlength=len(docs))[: len(docs)]
    )
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.diff(offsets) - min_overlaps + 1
    candidate_rows = np.flatnonzero(prefix_lengths > 0)
    prefixes = [
        np.sort(ranks[offsets[row] : offsets[row + 1]])[: prefix_lengths[row]]
        % (1 << TOKEN_BITS)
        for row in candidate_rows
    ]
    candidates = docs.select(["doc_id", "n_shingles"]).take(candidate_rows)
    return candidates.append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))


def _rank(
    counts: np.ndarray, buckets: np.ndarray | int, codes: np.ndarray
) -> np.ndarray:
    log_counts = np.minimum(4 * np.log2(counts), 127).astype(np.int64)
    return log_counts << TOKEN_BITS | buckets << 32 | codes.astype(np.int64)


def _doc_bucket(doc_ids, buckets: int):
    """Hash document ids to buckets, using arithmetic that gives identical results in Spark and NumPy."""
    prime = (1 << 31) - 1
    return (doc_ids % prime + prime) * 1_327_217_885 % prime % buckets


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def _union_tables(*tables: pa.Table) -> list[pa.RecordBatch]:
    """Union tables by column name into record batches, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default").to_batches()
