"""Count phrases using the stripes pattern (Lin and Dyer, 2010).

Each phrase prefix, including the empty one, is the key of a stripe: a counter of the words that follow it. The end
of a text segment counts as a word, so a stripe sums to the frequency of its prefix. Tasks compute stripes for a few
megabytes of text at a time and shuffle them, as compressed payloads, to their prefix's bucket, where they are summed
elementwise. To avoid skew, a prefix with very many successors is salted by next word across all buckets instead.

To keep many stripes in each payload, no task writes to more than `FAN_OUT` buckets. With more buckets than that,
stripes are shuffled in several rounds and merged after each.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.llm.batches import sizes_to_offsets, release_memory, slices_by_size
from kithgate.llm.frames import limit_arrow_batches, get_shuffle_partitions
from kithgate.llm.terms import tokenize_terms, hash_strings

# Word delimiters and segment delimiters. Phrases never cross a segment boundary.
WORD_GAPS = b" \t"
PIECE_STOPS = b".,;:!?\n\v\f\r"

END_OF_PIECE = ""

TEXT_BYTES_PER_CHUNK = 4 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
BUCKETS_PER_TASK = 8
FAN_OUT = 512

# Skewed prefixes are detected from a sample of this size. Sampling only affects bucket balance; counts cover all texts.
SURVEYED_BYTES = 32 << 20
MOST_WIDE_PREFIXES = 50_000
LEAST_SURVEYED_WIDTH = 16

_PARCELS = "bucket long, parcel binary"
_SUMMARIES = "key string, total long, strongest long, extensions map<string, long>"


@dataclass(frozen=True)
class Stripes:
    """Stripes as a sparse matrix: entry i records that `words[columns[i]]` follows `keys[rows[i]]` `counts[i]` times.

    A key is a group and a prefix separated by a newline. The entries of each stripe are contiguous.
    """

    keys: pa.Array
    words: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, groups: pa.Array, texts: pa.Array, max_words: int) -> "Stripes":
        """Build the stripes for all prefixes with fewer than `max_words` words."""
        terms = tokenize_terms(texts, WORD_GAPS, PIECE_STOPS)
        encoded_terms = terms.spellings.dictionary_encode()
        groups = groups.cast(pa.string()).dictionary_encode()
        words = pa.concat_arrays([encoded_terms.dictionary, pa.array([END_OF_PIECE])])
        end_id = len(words) - 1
        word_ids = np.insert(
            encoded_terms.indices.to_numpy(),
            np.flatnonzero(terms.ends_piece) + 1,
            end_id,
        )
        positions = np.flatnonzero(word_ids != end_id)

        keys = [pc.binary_join_element_wise(groups.dictionary, "", "\n")]
        entries = []
        prefix_ids = groups.indices.to_numpy().astype(np.int64)[terms.owners]
        for length in range(max_words):
            cells = prefix_ids * len(words) + word_ids[positions]
            cells, inverse, counts = np.unique(
                cells, return_inverse=True, return_counts=True
            )
            rows, columns = np.divmod(cells, len(words))
            entries.append((rows + sum(map(len, keys[:-1])), columns, counts))
            if length + 1 < max_words:
                is_phrase = columns != end_id
                can_extend = word_ids[positions] != end_id
                parts = keys[-1].take(rows[is_phrase]), words.take(columns[is_phrase])
                keys.append(pc.binary_join_element_wise(*parts, " " if length else ""))
                prefix_ids = (np.cumsum(is_phrase) - 1)[inverse[can_extend]]
                positions = positions[can_extend] + 1
        return cls(pa.concat_arrays(keys), words, *map(np.concatenate, zip(*entries)))

    @classmethod
    def merged(cls, payloads: Iterable[pa.Scalar]) -> "Stripes":
        """Deserialize the payloads and sum their stripes elementwise."""
        table = pa.concat_tables(
            pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
        )
        keys = table["key"].combine_chunks().dictionary_encode()
        counters = table["counter"].combine_chunks()
        words = counters.keys.dictionary_encode()
        rows = np.repeat(
            keys.indices.to_numpy().astype(np.int64), np.diff(counters.offsets)
        )
        cells = rows * len(words.dictionary) + words.indices.to_numpy()
        order = np.argsort(cells)
        starts = _run_starts(cells[order])
        counts = np.add.reduceat(counters.items.to_numpy()[order], starts)
        return cls(
            keys.dictionary,
            words.dictionary,
            *np.divmod(cells[order[starts]], len(words.dictionary)),
            counts,
        )

    def parcels(self, buckets: int, skewed_hashes: np.ndarray) -> pa.RecordBatch:
        """Hash-partition the stripes into one serialized payload per bucket.

        Partitioning by a multiple of `buckets` gives each entry the same bucket modulo `buckets`.
        """
        hashes = hash_strings(self.keys)
        salts = (
            hash_strings(self.words)[self.columns]
            * np.isin(hashes, skewed_hashes)[self.rows]
        )
        bucket_ids = ((hashes[self.rows] + salts) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order].astype(np.int64)
        rows = self.rows[order]
        stripe_starts = _run_starts(bucket_ids * len(self.keys) + rows)
        counters = self._counters(order, np.append(stripe_starts, len(order)))
        stripes = pa.record_batch(
            {"key": self.keys.take(rows[stripe_starts]), "counter": counters}
        )
        bucket_starts = _run_starts(bucket_ids[stripe_starts])
        payloads = [
            _serialize_stripes(stripes[start:end])
            for start, end in zip(bucket_starts, [*bucket_starts[1:], len(stripes)])
        ]
        return pa.record_batch(
            {
                "bucket": bucket_ids[stripe_starts[bucket_starts]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def summaries(self, min_count: int, skewed_hashes: np.ndarray) -> pa.Table:
        """Summarise each stripe whose total may reach `min_count`.

        Each row holds the total, the next words occurring at least `min_count` times, and their maximum count.
        """
        is_word = pc.not_equal(self.words, END_OF_PIECE).to_numpy(zero_copy_only=False)
        is_extension = is_word[self.columns] & (self.counts >= min_count)
        starts = _run_starts(self.rows)
        totals = np.add.reduceat(self.counts, starts)
        summaries = {
            "key": self.keys,
            "total": totals,
            "strongest": np.maximum.reduceat(self.counts * is_extension, starts),
            "extensions": self._counters(
                is_extension,
                sizes_to_offsets(
                    np.bincount(self.rows[is_extension], minlength=len(starts))
                ),
            ),
        }
        return pa.table(summaries).filter(
            (totals >= min_count) | np.isin(hash_strings(self.keys), skewed_hashes)
        )

    def _counters(self, entries: np.ndarray, offsets: np.ndarray) -> pa.MapArray:
        words = self.words.take(self.columns[entries])
        return pa.MapArray.from_arrays(
            offsets.astype(np.int32), words, pa.array(self.counts[entries])
        )


def count_stripes(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return the merged stripe of each `prefix` with fewer than `max_words` words, given non-null `group` and `text`.

    `total` is the prefix's frequency in its group. `extensions` maps the words that follow it at least `min_count`
    times to their counts, and `strongest` is the maximum of those counts. Prefixes rarer than `min_count` may be
    omitted, and a skewed prefix is returned as several rows of partial aggregates.
    """
    limit_arrow_batches(texts.sparkSession)
    total_bytes = texts.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
    fan_out, num_rounds = _plan_fan_out(
        max(ceil(total_bytes / TEXT_BYTES_PER_BUCKET), get_shuffle_partitions(texts))
    )
    buckets = fan_out**num_rounds
    num_partitions = max(
        ceil(buckets / BUCKETS_PER_TASK), get_shuffle_partitions(texts)
    )
    skewed_hashes = _find_skewed_prefixes(texts, max_words, total_bytes, buckets)

    def build_partial_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            stripes.parcels(fan_out, skewed_hashes)
            for stripes in _stripes_by_chunk(batches, max_words)
        )

    def make_combiner(next_buckets: int):
        return lambda table: pa.table(
            Stripes.merged(table["parcel"]).parcels(next_buckets, skewed_hashes)
        )

    def summarise(table: pa.Table) -> pa.Table:
        summaries = Stripes.merged(table["parcel"]).summaries(min_count, skewed_hashes)
        release_memory()
        return summaries

    def group_by_salted_bucket(payloads: DataFrame, current_buckets: int):
        """Salt each of the `current_buckets` buckets evenly, giving as many groups in total as final buckets."""
        salt_expr = (
            f"pmod(xxhash64(parcel), {buckets // current_buckets})"
            if current_buckets < buckets
            else "0"
        )
        salted = payloads.selectExpr(
            f"int(bucket + {current_buckets} * {salt_expr}) AS lot", "parcel"
        )
        return salted.repartitionById(num_partitions, "lot").groupBy("lot")

    payloads = texts.select("group", "text").mapInArrow(build_partial_stripes, _PARCELS)
    for round_index in range(1, num_rounds):
        payloads = group_by_salted_bucket(
            payloads, fan_out**round_index
        ).applyInArrow(make_combiner(fan_out ** (round_index + 1)), _PARCELS)
    summaries = group_by_salted_bucket(payloads, buckets).applyInArrow(
        summarise, _SUMMARIES
    )
    return summaries.selectExpr(
        r"substring_index(key, '\n', -1) AS prefix",
        "left(key, length(key) - length(prefix) - 1) AS group",
        "* EXCEPT (key)",
    )


def _plan_fan_out(buckets: int) -> tuple[int, int]:
    """Return the smallest fan-out that covers `buckets` in the fewest shuffle rounds, and the number of rounds."""
    num_rounds = 1
    while FAN_OUT**num_rounds < buckets:
        num_rounds += 1
    return ceil(buckets ** (1 / num_rounds)), num_rounds


def _find_skewed_prefixes(
    texts: DataFrame, max_words: int, size: int, buckets: int
) -> np.ndarray:
    """Return hashes of the keys whose entries would add over 10% to a bucket, assuming one entry per three bytes."""

    def compute_widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in _stripes_by_chunk(batches, max_words):
            widths = np.bincount(stripes.rows, minlength=len(stripes.keys))
            candidate_rows = np.flatnonzero(widths >= LEAST_SURVEYED_WIDTH)
            hashes = hash_strings(stripes.keys.take(candidate_rows)).view(np.int64)
            yield pa.record_batch({"key": hashes, "width": widths[candidate_rows]})

    sample_bytes = min(size, SURVEYED_BYTES)
    skewed_keys = (
        texts.sample(sample_bytes / max(size, 1), seed=0)
        .mapInArrow(compute_widths, "key long, width long")
        .groupBy("key")
        .agg(F.sum("width").alias("width"))
        .where(F.col("width") > sample_bytes / buckets / 30)
        .orderBy(F.desc("width"))
        .limit(MOST_WIDE_PREFIXES)
    )
    return skewed_keys.toArrow()["key"].to_numpy().view(np.uint64)


def _stripes_by_chunk(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[Stripes]:
    for batch in batches:
        for chunk_slice in slices_by_size(
            pc.binary_length(batch["text"]), TEXT_BYTES_PER_CHUNK
        ):
            yield Stripes.of_texts(
                batch["group"][chunk_slice], batch["text"][chunk_slice], max_words
            )
    release_memory()


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _serialize_stripes(stripes: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, stripes.schema, options=options) as writer:
        writer.write_batch(stripes)
    return sink.getvalue().to_pybytes()
