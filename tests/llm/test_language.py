import numpy as np
import pytest

from kithgate.llm import language, queries
from kithgate.llm.frames import read_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

# Synthetic languages whose adjacent alphabets overlap by half. There are enough to need a multi-byte bitmask.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzαβγδεζηθ"[3 * i :][:6] for i in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, generate_text(seed, 200, alphabet, 200))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(4)
    ]
    rows += [("l3", None), ("l3", ""), (None, "zzz"), ("und", "zzz")]
    return language.train_language_filters(
        create_df(spark, "lang string, text string", rows)
    )


def test_bloom_filters_have_no_false_negatives_and_correct_for_false_positives():
    ngrams = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    undersized_filters = language.LanguageBloomFilters(
        ["full", "sparse"], [ngrams[:20_000], ngrams[:100]], bits_per_gram=1
    )
    seen_rates, unseen_rates = undersized_filters.shares(
        ngrams, (np.arange(len(ngrams)) >= 20_000).astype(int), 2
    )
    assert undersized_filters.false_positive_rates[0] > 0.4
    assert seen_rates[0] == 1 and np.abs(unseen_rates).max() < 0.03


def test_identifies_every_trained_language(spark, filters):
    texts = [
        generate_text(9, 30, alphabet, 200).upper() for alphabet in ALPHABETS.values()
    ]
    predictions = collect_sorted_rows(
        language.identify_languages(documents(spark, texts), filters),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == list(ALPHABETS)
    assert all(0.8 < score <= 1 for *_, score in predictions)


def test_supports_hundreds_of_languages_and_breaks_ties_by_frequency(spark):
    texts = [
        "".join(chr(0x4E00 + 3 * i + offset) for offset in (0, 1, 2, 1, 0))
        for i in range(300)
    ]
    rows = [
        *((f"l{i}", text) for i, text in enumerate(texts)),
        *[("twin", texts[0])] * 2,
    ]
    trained = language.train_language_filters(
        create_df(spark, "lang string, text string", rows)
    )
    predictions = collect_sorted_rows(
        language.identify_languages(documents(spark, texts), trained),
        "doc_id",
        "lang_pred",
    )
    assert predictions == [(0, "twin"), *((i, f"l{i}") for i in range(1, 300))]


def test_classifies_edge_case_texts_without_truncation(spark, filters):
    mixed_text = f"{generate_text(1, 5_000, ALPHABETS['l0'], 200)} {generate_text(1, 90_000, ALPHABETS['l7'], 200)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 !? 🙂"),
        (3, "漢字漢字"),
        (4, mixed_text),
        (4, mixed_text),
        (None, None),
    ]
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows), "score", "document", "lang"
    )
    predictions = collect_sorted_rows(
        language.identify_languages(docs, filters), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 4
    assert predictions[4][1] in ALPHABETS and [row[1] for row in predictions[5:]] == [
        "l7",
        "l7",
    ]
    assert (
        collect_sorted_rows(
            language.filter_by_language(docs, filters), "doc_id", "score"
        )
        == [(4, "extra")] * 2
    )
    assert language.filter_by_language(docs, filters, wanted=["l0"]).count() == 0


def test_empty_training_set_predicts_undetermined(spark, filters):
    untrained = language.train_language_filters(
        create_df(spark, "lang string, text string", [])
    )
    assert collect_sorted_rows(
        language.identify_languages(documents(spark, ["abc"]), untrained)
    ) == [(0, "abc", "und", 0)]
    assert (
        collect_sorted_rows(language.identify_languages(documents(spark, []), filters))
        == []
    )


def test_held_out_accuracy(spark, data_folder):
    source = str(data_folder / "sf0.01")
    predictions = queries.language_predictions(spark, source).join(
        read_table(spark, source, "documents"), "doc_id"
    )
    held_out_count, accuracy = (
        predictions.where("held_out")
        .selectExpr("count(1)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert 280 < held_out_count < 390 and accuracy > 0.98
