"""Score documents for multiple toxicity categories with a classifier chain.

Categories are predicted in order, each by a linear model over the text's words and the probabilities of the
preceding categories. Spark draws a bounded sample of the labelled documents and selects every feature that is
predictive of a category. The chain is fitted to the resulting feature matrix and then applied to every document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.llm.batches import (
    build_alphabet,
    lowercase_code_points,
    mix64,
    iter_text_chunks,
)
from kithgate.llm.classifier_chain import (
    IncidenceMatrix,
    CategoryModel,
    predict_chain_probabilities,
    fit_chain,
)
from kithgate.llm.frames import limit_arrow_batches, sanitize_text, expand_struct
from kithgate.plans.staging import Staged, broadcast_if_small, stage_as_table

# Training on a toxic text is several times as costly as dropping a clean one, so the threshold is well below 0.5.
TOXICITY_THRESHOLD = 0.15

TEXT_BYTES_PER_CHUNK = 1 << 19

# Word prefixes of these lengths are used as features alongside the whole word, to cover inflections and compounds.
STEM_LENGTHS = (4, 5, 6)

# Setting this bit in a word or stem hash gives a separate feature for occurring more than once. A single occurrence
# may be a quotation or incidental, while repeated ones rarely are.
REPEAT_MARKER = 1

# Minimum z-score: a feature must be this many standard deviations more frequent in a category than expected by chance.
MIN_EVIDENCE = 3.0

# Examples that match on this many of their lowest feature hashes are near-duplicates, sharing a fold and sample weight.
SKETCH_LENGTH = 12


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain, holding the selected feature hashes and one model per category."""

    categories: list[str]
    features: np.ndarray
    links: list[CategoryModel]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's probability for each category as `<category>_score`."""
        hashes, text_indices = hash_word_features(texts)
        is_known = pc.is_in(hashes, pa.array(self.features & ~REPEAT_MARKER)).to_numpy(
            zero_copy_only=False
        )
        hashes, text_indices = _mark_repeats(hashes[is_known], text_indices[is_known])
        columns = (
            pc.index_in(hashes, pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        flat_indices = np.unique(
            columns[columns >= 0] * len(texts) + text_indices[columns >= 0]
        )
        incidence = IncidenceMatrix(
            flat_indices % len(texts),
            flat_indices // len(texts),
            len(texts),
            len(self.features),
        )
        scores = [
            pa.array(column)
            for column in predict_chain_probabilities(self.links, incidence).T
        ]
        return pa.StructArray.from_arrays(
            scores, [f"{category}_score" for category in self.categories]
        )


def hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased words, word stems and symbol sequences, and the source text index of each."""
    code_points, text_indices = lowercase_code_points(texts)
    alphabet = build_alphabet(code_points)
    char_classes = np.select(
        [np.strings.isspace(alphabet), np.strings.isalnum(alphabet)], [0, 1], 2
    ).astype(np.int8)[code_points]
    boundaries = np.flatnonzero(
        np.diff(char_classes, prepend=np.int8(-1), append=np.int8(-1))
    )
    starts, lengths = boundaries[:-1], np.diff(boundaries)

    # Characters are hashed with their position in the word, so any prefix hash is a difference of two cumulative sums.
    positions = (np.arange(len(code_points)) - np.repeat(starts, lengths)).view(
        np.uint64
    )
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(positions << np.uint64(21) | code_points)),
        ]
    )
    is_word = char_classes[starts] > 0
    starts, lengths = starts[is_word], lengths[is_word]
    spans = [
        (starts, lengths),
        *((starts[lengths > stem_length], stem_length) for stem_length in STEM_LENGTHS),
    ]
    hashes = np.concatenate(
        [
            prefix_sums[offsets + length] - prefix_sums[offsets]
            for offsets, length in spans
        ]
    )
    return hashes.view(np.int64) & ~REPEAT_MARKER, np.concatenate(
        [text_indices[offsets] for offsets, _ in spans]
    )


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    folds: int = 3,
    penalty: float = 0.1,
) -> ToxicityChain:
    """Train a chain for `categories`, in that order, on the `text` of the documents whose `doc_id` is in `labels`.

    `labels` has a column of 1, 0 or null for each category. A null excludes the document from training for that
    category only, and multiple labels for a document resolve to the maximum. At most `max_examples` documents are
    sampled by id hash, then deduplicated on features and labels. Near-duplicates are retained, but share one fold
    and, where their labels agree, a total sample weight of 1. The number of features is not capped: the L1
    `penalty` selects among them. With no training examples, the chain scores everything 0.
    """
    if not categories or folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    limit_arrow_batches(docs.sparkSession)
    examples = _sample_training_examples(docs, labels, categories, max_examples)
    features = _select_features(examples, len(categories))

    @F.arrow_udf("array<int>")
    def index_features(hashes: pa.Array) -> pa.Array:
        columns = pc.index_in(hashes.flatten(), pa.array(features))
        row_indices = (
            hashes.value_parent_indices().filter(columns.is_valid()).to_numpy()
        )
        offsets = np.searchsorted(row_indices, np.arange(len(hashes) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, columns.drop_null())

    sample = examples.frame.select(
        "doc_id",
        "sketch",
        "labels",
        "vote",
        index_features("features").alias("columns"),
    )
    training_table = sample.toArrow().sort_by("doc_id")
    feature_indices = training_table["columns"].combine_chunks()
    rows = feature_indices.value_parent_indices().to_numpy()
    columns = feature_indices.flatten().to_numpy()
    order = np.argsort(columns, kind="stable")
    models = fit_chain(
        IncidenceMatrix(
            rows[order], columns[order], len(training_table), len(features)
        ),
        training_table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories)),
        training_table["sketch"].to_numpy() % folds,
        penalty,
        training_table["vote"].to_numpy(),
    )
    return ToxicityChain(list(categories), features, models)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add each category's probability as `<category>_score`, replacing any existing columns with those names.

    The full `text` is scored. Null or empty text gets the low baseline score of a text with no predictive words.
    Rows are scored independently, so duplicates are preserved and empty input produces empty output.
    """

    @F.arrow_udf(
        ", ".join(f"`{category}_score` double" for category in chain.categories)
    )
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(chain.predict, iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK))

    limit_arrow_batches(docs.sparkSession)
    return expand_struct(docs, predict(sanitize_text("text")))


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    category: str,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the documents whose probability for `category` is below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("document")), chain)
    return scored.where(F.col(f"`{category}_score`") < threshold).select("document.*")


def _mark_repeats(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and text indices, setting `REPEAT_MARKER` on each occurrence after the first in a text."""
    order = np.lexsort((hashes, text_indices))
    hashes = hashes[order]
    text_indices = text_indices[order]
    hashes[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] |= REPEAT_MARKER
    return hashes, text_indices


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> Staged:
    """Sample examples with `labels`, sorted `features`, a near-duplicate `sketch` and a sample weight (`vote`)."""

    @F.arrow_udf("array<long>")
    def extract_distinct_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK):
            hashes, text_indices = hash_word_features(texts)
            ends = np.cumsum(np.bincount(text_indices, minlength=len(texts)))
            hash_counts = map(
                np.unique_counts,
                np.split(hashes[np.argsort(text_indices, kind="stable")], ends[:-1]),
            )
            features = [
                np.concatenate([unique, unique[counts > 1] | REPEAT_MARKER])
                for unique, counts in hash_counts
            ]
            yield pa.array(features, pa.list_(pa.int64()))

    min_hashes_expr = f"filter(slice(features, 1, {2 * SKETCH_LENGTH}), feature -> feature & {REPEAT_MARKER} = 0)"
    max_labels = F.struct(
        *(
            F.max((labels[name].cast("double") > 0).cast("double"))
            for name in categories
        )
    )
    doc_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_labels.alias("marks"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = stage_as_table(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    doc_features = stage_as_table(
        docs.select("doc_id", "text")
        .join(sampled_labels.hinted, "doc_id")
        .withColumn(
            "features", F.sort_array(extract_distinct_features(sanitize_text("text")))
        )
        .selectExpr(
            "features",
            "array(marks.*) AS labels",
            f"xxhash64(slice({min_hashes_expr}, 1, {SKETCH_LENGTH})) AS sketch",
            "xxhash64(features) AS digest",
            "struct(doc_id, monotonically_increasing_id() AS row) AS place",
        )
    ).frame
    metrics = {
        f"{metric}_{i}": f"zeroifnull(sum(vote * {value_expr}))"
        for i in range(len(categories))
        for metric, value_expr in (
            ("count", f"int(labels[{i}] IS NOT NULL)"),
            ("sum", f"labels[{i}]"),
        )
    }
    # Deduplicate on the narrow columns to avoid shuffling the feature arrays.
    deduplicated = doc_features.groupBy("sketch", "labels", "digest").agg(
        F.expr("min(place) AS first")
    )
    weighted = deduplicated.selectExpr(
        "labels", "first.row", "1 / count(1) OVER (PARTITION BY sketch, labels) AS vote"
    )
    staged_weights = stage_as_table(weighted, **metrics)
    weights = broadcast_if_small(
        staged_weights.frame.select("row", "vote"), staged_weights.rows
    )
    examples = doc_features.select("sketch", "labels", "features", "place.*").join(
        weights, "row"
    )
    return Staged(examples, staged_weights.rows, staged_weights.observed)


def _select_features(examples: Staged, num_categories: int) -> np.ndarray:
    """Return the features with a significant positive association with any category, by descending z-score."""
    z_scores = []
    for i in range(num_categories):
        base_rate = examples.observed[f"sum_{i}"] / max(
            examples.observed[f"count_{i}"], 1
        )
        label = F.col(f"label_{i}")
        support = F.sum(F.when(label.isNotNull(), F.col("vote")))
        positives = F.sum(label * F.col("vote"))
        z_scores.append(
            F.try_divide(
                positives - support * base_rate,
                F.sqrt(support * base_rate * (1 - base_rate)),
            )
        )
    label_cols = (F.col("labels")[i].alias(f"label_{i}") for i in range(num_categories))
    exploded = examples.frame.select(
        F.explode("features").alias("feature"), "vote", *label_cols
    )
    scored = exploded.groupBy("feature").agg(
        F.round(F.greatest(*z_scores, F.lit(0.0)), 9).alias("evidence")
    )
    selected = scored.where(F.col("evidence") >= MIN_EVIDENCE).toArrow()
    return selected.sort_by([("evidence", "descending"), ("feature", "ascending")])[
        "feature"
    ].to_numpy()
