"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are stored side by side, one bit per language in each slot, so a few lookups give the bitmask of all languages
that contain an n-gram. A text's hits are counted per language, and each count is corrected for the false positive
rate of that language's filter.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.llm.batches import (
    GOLDEN_RATIO_64,
    SPACE,
    build_alphabet,
    lowercase_code_points,
    mix64,
    iter_text_chunks,
)
from kithgate.llm.frames import limit_arrow_batches, sanitize_text, expand_struct
from kithgate.plans.staging import stage_as_table

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
TEXT_BYTES_PER_CHUNK = 1 << 18
TRAINING_BYTES_PER_CHUNK = 2 << 20

# Lookup table from a byte value to its eight bits, least significant first.
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageBloomFilters:
    """Per-language Bloom filters. Ties are broken in favour of the language listed first."""

    def __init__(
        self,
        languages: Sequence[str],
        ngrams: Sequence[np.ndarray],
        bits_per_gram: int = 12,
        num_hashes: int = 2,
    ):
        self.languages = list(languages)
        slot_bits = max(
            bits_per_gram * max(map(len, ngrams), default=0), 64
        ).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        self._multipliers = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        self._planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
        fill_ratios = []
        for lang_id, lang_ngrams in enumerate(ngrams):
            plane = self._planes[lang_id // 8]
            bit = np.uint8(1 << lang_id % 8)
            for slots in self._slots(lang_ngrams):
                plane[slots] |= bit
            fill_ratios.append(np.count_nonzero(plane & bit) / len(plane))
        self.false_positive_rates = np.array(fill_ratios) ** num_hashes

    def shares(
        self, ngrams: np.ndarray, text_ids: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        first_slots, *other_slots = self._slots(ngrams)
        counts = []
        for plane in self._planes:
            masks = plane.take(first_slots)
            for slots in other_slots:
                masks &= plane.take(slots)
            counts.append(
                np.bincount(text_ids * 256 + masks, minlength=256 * num_texts).reshape(
                    num_texts, 256
                )
                @ BYTE_TO_BITS
            )
        hits = np.hstack(counts)[:, : len(self.languages)]
        hit_rates = (
            hits / np.maximum(np.bincount(text_ids, minlength=num_texts), 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and `score` for each text."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            ngrams, text_ids = hash_char_ngrams(texts)
            hit_rates = self.shares(ngrams, text_ids, len(texts)).clip(0, 1)
            has_letter = np.bincount(text_ids, minlength=len(texts)) > 0
            lang_ids = np.where(has_letter, hit_rates.argmax(axis=1), lang_ids)
            scores = hit_rates.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def _slots(self, ngrams: np.ndarray) -> list[np.ndarray]:
        return [
            (ngrams * multiplier >> self._shift).view(np.int64)
            for multiplier in self._multipliers
        ]


def hash_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every character 2- to 4-gram. Runs of non-letters collapse to one space."""
    code_points, text_ids = lowercase_code_points(texts)
    is_letter = np.strings.isalpha(build_alphabet(code_points))[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1) | (np.diff(text_ids, prepend=-1) != 0)
    code_points = np.where(is_letter, code_points, SPACE)[keep_mask].astype(np.uint64)
    text_ids = text_ids[keep_mask]
    hashes = mix64(code_points)
    ngrams = []
    ngram_text_ids = []
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * GOLDEN_RATIO_64
        is_same_text = text_ids[offset:] == text_ids[:-offset]
        ngrams.append(hashes[is_same_text])
        ngram_text_ids.append(text_ids[offset:][is_same_text])
    return np.concatenate(ngrams), np.concatenate(ngram_text_ids)


def train_language_filters(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    min_frequency: float = 2e-5,
    min_contrast: float = 0.25,
) -> LanguageBloomFilters:
    """Train filters on `text` and `lang`, ignoring rows where either is null or the language is undetermined.

    About `docs_per_language` full texts per language are sampled by hash. An n-gram is characteristic of a language
    if its relative frequency there is at least `min_frequency`, and at least `min_contrast` times that in any other
    language, which excludes quoted foreign text. A model therefore has at most `1 / min_frequency` n-grams per
    language. Languages are ordered by descending document count; empty input gives a model with no languages.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.where(F.col("lang") != UNDETERMINED).select(
        F.col("lang").cast("string"), "text"
    )
    doc_counts = (
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    )
    if not doc_counts:
        return LanguageBloomFilters([], [])
    lang_id = (
        F.array_position(F.lit([row.lang for row in doc_counts]), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit([row["count"] for row in doc_counts])[lang_id])
        < docs_per_language
    )
    ngram_counts = stage_as_table(
        labelled.where(F.when(lang_id >= 0, is_sampled))
        .select(lang_id.alias("language"), sanitize_text("text").alias("text"))
        .mapInArrow(_count_ngrams, "language int, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    ).frame
    totals = F.broadcast(
        ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    )
    selected = (
        ngram_counts.join(totals, "language")
        .selectExpr("language", "gram", "count / total AS share")
        .where(F.col("share") >= min_frequency)
        .selectExpr("*", "share / max(share) OVER (PARTITION BY gram) AS contrast")
        .where(F.col("contrast") >= min_contrast)
        .select("language", "gram")
        .toArrow()
    )
    lang_ids = selected["language"].to_numpy()
    ngrams = selected["gram"].to_numpy().view(np.uint64)
    return LanguageBloomFilters(
        [row.lang for row in doc_counts],
        [ngrams[lang_ids == i] for i in range(len(doc_counts))],
    )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add `lang_pred` and `score`, replacing columns of those names. Predictions use only the full `text`.

    The score, from 0 to 1, is the fraction of the text's n-grams that are characteristic of the predicted language.
    A text that is null or has no letters gets 'und' and 0, as does every text if the model has no languages. Rows
    are classified independently, so duplicates are preserved and empty input gives empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(filters.predict, iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK))

    limit_arrow_batches(docs.sparkSession)
    return expand_struct(docs, predict(sanitize_text("text")))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep documents, unchanged, classified as a `wanted` language (default: any trained) with at least `min_score`."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("document")), filters
    )
    is_wanted = F.col("lang_pred").isin(
        list(filters.languages if wanted is None else wanted)
    )
    return predictions.where(is_wanted & (F.col("score") >= min_score)).select(
        "document.*"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_text_chunks([texts], TRAINING_BYTES_PER_CHUNK):
                ngrams, counts = np.unique(
                    hash_char_ngrams(chunk)[0].view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
