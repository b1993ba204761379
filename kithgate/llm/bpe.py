"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark partition.

Text is split into words by a regex. Each word missing from the partition's cache is exploded to one row per byte.
A recursive query joins those rows to the merge table and merges the word's leftmost lowest-rank pair until no
merge applies. Decoding joins ids to the vocabulary and concatenates their bytes in order. No shuffle is
needed, and a task's memory is bounded by the constants below and its longest text.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.llm.batches import (
    sizes_to_offsets,
    release_memory,
    slices_by_size,
    iter_text_chunks,
)
from kithgate.llm.frames import limit_arrow_batches, sanitize_text, expand_struct
from kithgate.llm.word_splitting import SPLIT_PATTERN, split_words

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

TEXT_BYTES_PER_CHUNK = 3 << 20
TEXT_BYTES_PER_SPLIT = 1 << 19
WORD_BYTES_PER_QUERY = 250_000
IDS_PER_QUERY = 250_000
WORD_CACHE_SIZE = 600_000

# One merge per pass is quadratic in word length, so longer words use an equivalent heap-based algorithm.
MAX_QUERY_WORD_LENGTH = 256

# Each row holds a token spanning bytes [`head`, `tail`) and the next token. A merge drops the left row,
# replaces the right row with the merged token, and updates `next_token` on the preceding row.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, head, tail, token, next_token, is_final) AS (
    SELECT word, head, head + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        tokens.word,
        if(tokens.head = best.tail, best.head, tokens.head),
        tokens.tail,
        if(tokens.head = best.tail, best.rank, token),
        if(tokens.tail = best.head, best.rank, next_token),
        best.word IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (choice >> 32)::INT AS rank, (choice >> 16 & 65535)::INT AS head, (choice & 65535)::INT AS tail
        FROM (
            SELECT word, min(rank * 4294967296 + head * 65536 + tail) AS choice
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT is_final
            GROUP BY word
        )
    ) AS best ON best.word = tokens.word
    WHERE NOT is_final AND tokens.head IS DISTINCT FROM best.head
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, head
"""

# Tokens may contain partial UTF-8 characters, so they are concatenated as hex strings.
DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY position)) AS decoded, count(*) AS known
FROM text_tokens JOIN spellings USING (token)
GROUP BY text
"""


class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the regex that splits text into words."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self.merges = pa.table(
            list(np.array(merge_rules, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        )
        self.spellings = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "digits": [token.hex() for token in ranks],
            }
        )


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with one base64 token and its rank per line. Defaults to the 50k file in `$TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into `ids`, replacing any existing column of that name.

    Null or empty text produces no tokens, and special token strings are treated as ordinary text. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            yield from map(
                codec.encode, iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK)
            )

    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn("ids", encode_udf(sanitize_text("text")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into the binary column `decoded`, replacing any existing column of that name.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            yield from map(codec.decode, batches)

    limit_arrow_batches(df.sparkSession)
    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in one Python worker, so callers can verify that `ids` represent the text losslessly."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(vocabulary)) as codec:
            for ids in map(
                codec.encode, iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK)
            ):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    limit_arrow_batches(docs.sparkSession)
    return expand_struct(docs, round_trip_udf(sanitize_text("text")))


class _Codec:
    """Per-partition BPE codec with a word cache. DuckDB runs single-threaded because Spark gives the task one core."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(vocabulary.spellings).create("spellings")
        self._forget_words()

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget_words()
        batches = (
            texts[chunk].to_pylist()
            for chunk in slices_by_size(pc.binary_length(texts), TEXT_BYTES_PER_SPLIT)
        )
        word_lists = pa.concat_arrays(
            [split_words(batch, self._vocabulary.pattern) for batch in batches]
        )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        release_memory()
        new_tokens = [
            self._contract(new_words[chunk])
            for chunk in slices_by_size(
                pc.binary_length(new_words), WORD_BYTES_PER_QUERY
            )
        ]
        self._words, self._tokens = dict_encoded.dictionary, pa.concat_arrays(
            [self._tokens, *new_tokens]
        )
        word_tokens = self._tokens.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_lists.offsets), word_tokens.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0)
        expected_counts = lengths.to_numpy()
        decoded = [None if length else b"" for length in expected_counts]
        for chunk in slices_by_size(lengths, IDS_PER_QUERY):
            text_indices = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32),
                expected_counts[chunk],
            )
            columns = {
                "text": text_indices,
                "position": np.arange(len(text_indices), dtype=np.int32),
                "token": id_lists[chunk].flatten(),
            }
            self._database.register("text_tokens", pa.table(columns))
            for text_index, content, num_matched in self._database.sql(
                DECODE_TOKENS_SQL
            ).fetchall():
                decoded[text_index] = (
                    content if num_matched == expected_counts[text_index] else None
                )
        return pa.array(decoded, pa.binary())

    def _forget_words(self) -> None:
        """Reset the cache to the vocabulary. Each entry maps to its own token, even if no merges produce it."""
        ids = self._vocabulary.spellings["token"].combine_chunks()
        self._words = pa.array(list(self._vocabulary.ranks), pa.binary())
        self._tokens = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1, dtype=np.int32), ids
        )

    def _contract(self, words: pa.Array) -> pa.Array:
        is_long = pc.binary_length(words).to_numpy() > MAX_QUERY_WORD_LENGTH
        query_tokens = self._contract_by_query(words.filter(~is_long))
        heap_tokens = [
            _bpe_merge_with_heap(word, self._vocabulary.ranks)
            for word in words.filter(is_long).to_pylist()
        ]
        inverse_order = np.argsort(np.argsort(is_long, kind="stable"))
        return pa.concat_arrays(
            [query_tokens, pa.array(heap_tokens, query_tokens.type)]
        ).take(inverse_order)

    def _contract_by_query(self, words: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        tokens = self._vocabulary.byte_tokens[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "head": (np.arange(len(tokens)) - np.repeat(offsets[:-1], lengths)).astype(
                np.int32
            ),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("word_bytes", pa.table(columns))
        merged = self._database.sql(BPE_MERGE_SQL).to_arrow_table()
        counts = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), merged["token"].combine_chunks()
        )


def _bpe_merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merge applies, in O(n log n) time."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {start + 1: start for start in range(len(word))}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (
                rank := ranks.get(word[start_by_end[boundary] : end_by_start[boundary]])
            )
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_end[boundary], boundary, end_by_start[boundary])
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
