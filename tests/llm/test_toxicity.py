import numpy as np
import pytest

from kithgate.llm import toxicity
from kithgate.llm.classifier_chain import (
    IncidenceMatrix,
    predict_chain_probabilities,
    fit_chain,
)
from kithgate.llm.frames import read_table
from tests.llm.corpora import LONG_TEXT, documents, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, insult int, threat int"


@pytest.fixture(scope="module")
def chain(spark):
    # The offensive words are made up for the test.
    flags = [(doc_id % 4 == 0, doc_id % 5 == 0) for doc_id in range(300)]
    texts = [
        generate_text(doc_id, 30, vocabulary=300)
        + f" zurqy{doc_id}" * insult
        + " vyxx" * threat
        for doc_id, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (i, int(insult), None if i % 7 == 0 else int(threat))
        for i, (insult, threat) in enumerate(flags)
    ]
    labels += [(0, 0, 0), (None, 1, 1), (999, 1, 1), (300, 0, 0)]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, None]), "features", "labels", "insult"
    )
    return toxicity.train_toxicity_chain(
        docs_df.union(docs_df),
        create_df(spark, LABEL_SCHEMA, labels),
        ["insult", "threat"],
    )


def to_incidence(matrix):
    columns, rows = np.nonzero(matrix.T)
    return IncidenceMatrix(rows, columns, *matrix.shape)


def test_sparsely_labeled_category_uses_previous_classifier_predictions():
    word_ids = np.arange(2_000) % 100
    matrix = word_ids[:, None] == np.arange(40)
    is_toxic = (word_ids < 40).astype(float)
    sparse_labels = np.where(
        (np.arange(2_000) < 100) & (word_ids >= 20), is_toxic, np.nan
    )
    models = fit_chain(
        to_incidence(matrix),
        np.column_stack([is_toxic, sparse_labels]),
        np.arange(2_000) % 3,
        penalty=1.0,
    )
    assert not models[1].weights.any()
    assert np.array_equal(
        predict_chain_probabilities(models, to_incidence(matrix))[:, 1] > 0.5, is_toxic
    )


def test_chain_does_not_rely_on_overfitted_previous_classifier():
    noise = np.random.default_rng(0).integers(0, 2, 300).astype(float)
    one_hot_features = to_incidence(np.eye(300))
    first, second = fit_chain(
        one_hot_features,
        np.column_stack([noise, 1 - noise]),
        np.arange(300) % 3,
        penalty=0.3,
    )
    train_probabilities = first.probabilities(one_hot_features, np.empty((300, 0)))
    assert np.corrcoef(train_probabilities, noise)[0, 1] > 0.99
    assert second.chain_weights[0] > -0.5


def test_scores_distinguish_categories_over_full_text(spark, chain):
    texts = [None, "", LONG_TEXT, f"{LONG_TEXT} ZURQYISH!", "🙂 vyxx", "zurqy7, vyxx"]
    scored_df = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, texts), "threat_score"), chain
    )
    assert collect_sorted_rows(
        scored_df.selectExpr(
            "doc_id", "int(insult_score > 0.5)", "int(threat_score > 0.5)"
        )
    ) == [*((0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 0), (4, 0, 1), (5, 1, 1))]


def test_repeated_stem_can_score_higher_than_single_occurrence(spark):
    # The offensive words are made up for the test.
    suffixes = ["", " zurqy{0}", " zurqy{0} zurqyed{0}"]
    texts = [
        generate_text(doc_id, 30, vocabulary=300) + suffixes[doc_id % 3].format(doc_id)
        for doc_id in range(300)
    ]
    labels_df = create_df(
        spark,
        "doc_id long, insult int",
        [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(300)],
    )
    model = toxicity.train_toxicity_chain(
        documents(spark, texts), labels_df, ["insult"]
    )
    test_df = documents(
        spark, ["zurqy", "zurqy", "zurqy zurqy", "zurqyish and zurqyest"]
    ).coalesce(1)
    flagged_df = toxicity.score_toxicity(test_df, model).where(
        f"insult_score >= {toxicity.TOXICITY_THRESHOLD}"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [(2,), (3,)]


@pytest.mark.concurrent
@pytest.mark.parametrize(("words", "twins"), [(1, 200), (700, 9_100)])
def test_drops_toxic_variants_of_clean_texts_regardless_of_toxic_vocabulary_size(
    spark, words, twins
):
    # The offensive words are made up for the test.
    clean = generate_text(0, 40 * twins, vocabulary=300).split()
    clean = [" ".join(clean[40 * i : 40 * i + 40]) for i in range(twins)]
    docs_df = documents(
        spark, [*clean, *(f"{text} {i % words:03d}z" for i, text in enumerate(clean))]
    )
    labels_df = docs_df.selectExpr("doc_id", f"int(doc_id >= {twins}) AS insult")
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.train_toxicity_chain(docs_df, labels_df, ["insult"]), "insult"
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(twins)
    ]


def test_drop_toxic_preserves_other_rows_and_columns(spark, chain):
    rows = [(None, "abc"), (1, None), (1, None), (2, "vyxx")]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows), "threat_score", "document"
    )
    assert collect_sorted_rows(toxicity.drop_toxic(docs_df, chain, "threat")) == [
        (*row, "extra", "extra") for row in rows[:3]
    ]
    assert (
        collect_sorted_rows(toxicity.drop_toxic(documents(spark, []), chain, "threat"))
        == []
    )


def test_empty_training_set_yields_zero_scores(spark):
    model = toxicity.train_toxicity_chain(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, []), ["insult", "threat"]
    )
    assert collect_sorted_rows(
        toxicity.score_toxicity(documents(spark, ["vyxx"]), model)
    ) == [(0, "vyxx", 0, 0)]


def test_held_out_precision_and_recall(spark, data_folder):
    docs_df, labels_df = (
        read_table(spark, str(data_folder / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 4 != 0").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    model = toxicity.train_toxicity_chain(docs_df, train_labels_df, ["spam", "toxic"])
    scored_df = toxicity.score_toxicity(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    predictions_df = scored_df.selectExpr(
        "toxic", f"int(toxic_score >= {toxicity.TOXICITY_THRESHOLD}) AS flagged"
    )
    true_positives, num_flagged, num_toxic = predictions_df.selectExpr(
        "sum(toxic * flagged)", "sum(flagged)", "sum(toxic)"
    ).first()
    assert true_positives / num_flagged > 0.9 and true_positives / num_toxic > 0.9
