"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

Each k-gram of tokens gets a rolling hash. The minimum of every `window` consecutive hashes is selected along with its
position, with ties going to the rightmost. Two texts that share `k + window - 1` consecutive tokens are guaranteed to
share a selected hash, and sequences shorter than `k` never match. A fingerprint is a single per-row expression, so it
needs no shuffle, and its cost is linear in the text length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage_as_table

# Word tokens. Long sequences without whitespace, as in Chinese or minified code, are split into multiple tokens.
WORD_PATTERN = r"\S{1,32}"
CHARACTER_PATTERN = r"\S"

# Spark copies an array on every append, so the rolling hash restarts after this many positions.
ROLLING_HASH_LENGTH = 24

LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """Fingerprinting parameters. `token` is the regex used to tokenize the lowercased text."""

    k: int = 5
    window: int = 4
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not 1 <= self.k < 64 or self.window < 1:
            raise ValueError("k must be from 1 to 63, and the window at least 1")

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: shared sequences of at least this many tokens are always detected."""
        return self.k + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """Return the selected hashes in text order, as structs of `hash` and `position` (zero-based token offset).

        Text that is null or has no tokens yields an empty array. Text with fewer than `k` tokens yields a single hash
        of all its tokens, and text with fewer than `window` hashes yields the minimum hash.
        """
        return _let(self.gram_hashes(text), self._winnow)

    def gram_hashes(self, text: Column) -> Column:
        """Compute the cyclic polynomial hash (Cohen, 1997) of each k-gram."""
        tokens = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(self.token), 0
        )
        return _let(F.transform(tokens, lambda token: F.xxhash64(token)), self._roll)

    def _roll(self, tokens: Column) -> Column:
        last_start = F.size(tokens) - self.k

        def append_token(gram_hash: Column, token_hash: Column) -> Column:
            return _rotate_left(gram_hash, 1).bitwiseXOR(token_hash)

        def append_next_hash(hashes: Column, prev_start: Column) -> Column:
            extended = append_token(
                F.element_at(hashes, -1), F.get(tokens, prev_start + self.k)
            )
            return F.concat(
                hashes,
                F.array(
                    extended.bitwiseXOR(_rotate_left(F.get(tokens, prev_start), self.k))
                ),
            )

        def hash_chunk(start: Column) -> Column:
            terms = (
                _rotate_left(F.get(tokens, start + offset), self.k - 1 - offset)
                for offset in range(self.k)
            )
            initial = F.array(reduce(lambda left, right: left.bitwiseXOR(right), terms))
            positions = F.sequence(
                start, F.least(start + (ROLLING_HASH_LENGTH - 1), last_start) - 1
            )
            return F.when(
                start < last_start, F.aggregate(positions, initial, append_next_hash)
            ).otherwise(initial)

        return (
            F.when(
                last_start >= 0,
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(0), last_start, F.lit(ROLLING_HASH_LENGTH)),
                        hash_chunk,
                    )
                ),
            )
            .when(
                F.size(tokens) > 0,
                F.array(F.aggregate(tokens, F.lit(0).cast("long"), append_token)),
            )
            .otherwise(tokens)
        )

    def _winnow(self, hashes: Column) -> Column:
        # Pack each hash's upper 32 bits with its inverted position, so the smallest key is the rightmost minimum.
        minima = F.transform(
            hashes,
            lambda gram_hash, pos: gram_hash.bitwiseOR(F.lit(LOW_32_BITS_MASK)) - pos,
        )
        width = 1
        while width < self.window:
            increment = min(width, self.window - width)
            minima = _let(minima, partial(_widen_window_minima, reach=increment))
            width += increment
        positions = F.transform(
            F.array_distinct(minima),
            lambda key: F.bitwise_not(key).bitwiseAND(F.lit(LOW_32_BITS_MASK)),
        )
        return F.transform(
            positions.cast("array<int>"),
            lambda pos: F.struct(
                F.get(hashes, pos).alias("hash"), pos.alias("position")
            ),
        )


def fingerprint_documents(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add a `fingerprint` column computed from the full `text`, replacing any existing column of that name.

    Rows are processed independently, so null IDs and duplicate rows are preserved. Empty input returns no rows.
    """
    return docs.withColumn("fingerprint", config.fingerprint(F.col("text")))


def jaccard_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct fingerprint hashes, or 1 if both are empty."""
    total_size = F.size(hashes) + F.size(other_hashes)
    intersection_size = F.size(F.array_intersect(hashes, other_hashes))
    return _let(
        intersection_size,
        lambda count: F.when(total_size > 0, count / (total_size - count)).otherwise(
            1.0
        ),
    )


def find_fingerprint_matches(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return matches against earlier documents as `doc_id`, `position`, `first_doc_id` and `first_position`.

    Each hash is matched only with its first occurrence, so a passage shared by many documents produces one row per
    document rather than one per pair. Rows with a null ID are dropped, and duplicate rows count once.
    """
    fingerprinted = fingerprint_documents(
        docs.select("doc_id", "text").where("doc_id IS NOT NULL"), config
    )
    occurrences = stage_as_table(fingerprinted.drop("text")).frame.select(
        "doc_id", F.inline("fingerprint")
    )
    first_occurrences = occurrences.groupBy("hash").agg(
        F.expr(
            "min(struct(doc_id AS first_doc_id, position AS first_position)) AS first"
        ),
        F.expr("max(doc_id) AS last_doc_id"),
    )
    matches = skew_join(
        occurrences,
        first_occurrences.where("first.first_doc_id < last_doc_id"),
        ["hash"],
    )
    return (
        matches.where("first.first_doc_id < doc_id")
        .select("doc_id", "position", "first.*")
        .distinct()
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` references it repeatedly or inside nested loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _widen_window_minima(minima: Column, reach: int) -> Column:
    """Combine sliding-window minima into the minima of windows that are `reach` elements wider."""
    num_windows = F.size(minima) - reach
    widened_minima = F.zip_with(
        F.slice(minima, 1, num_windows),
        F.slice(minima, reach + 1, num_windows),
        lambda x, y: F.least(x, y),
    )
    return F.when(num_windows > 0, widened_minima).otherwise(
        F.slice(F.sort_array(minima), 1, 1)
    )
