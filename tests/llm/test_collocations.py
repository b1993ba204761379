import re
from collections import Counter, defaultdict
from random import Random

import pytest

from kithgate.llm import collocations, stripes
from kithgate.llm.collocations import mine_collocations
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

DOCUMENT_SCHEMA = "lang string, text string"


def brute_force_collocations(
    rows, per_language: int, max_length: int, min_count: int
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for n in range(1, max_length + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(n)))
                )
    expected = []
    for lang, counts in counts_by_lang.items():
        candidates = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        ]
        subsumed = {
            candidate[start:end]
            for candidate in candidates
            for start in range(len(candidate))
            for end in range(start + 2, len(candidate) + (start > 0))
            if 2 * counts[candidate] >= counts[candidate[start:end]]
        }
        scored = []
        for phrase in {*candidates} - subsumed:
            split_counts = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            splits = [
                (10**6 * counts[phrase] ** 2 // (left * right), left, right)
                for left, right in split_counts
            ]
            score, left, right = min(splits, key=lambda split: split[0])
            scored.append((-score, -counts[phrase], b" ".join(phrase), left, right))
        words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[:per_language], 1
        ):
            expected.append(
                (lang, rank, phrase.decode(), -count, left, right, words, -score)
            )
    return sorted(expected)


def random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    words = [
        *"abcdefgh",
        "A",
        "É",
        "é",
        "a\0",
        "🙂",
        "￿",
        "x y",
        "x y z",
        "p q r s",
        " ",
    ]
    separators = [*" " * 12, "  ", "\t", ". ", ",", "\n", "\r", "\v", "?!"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))
        for length in range(140)
    ]
    rows = [
        (rng.choice(["en", "en", "und", None, "", "two\nlines"]), text)
        for text in texts
    ]
    return [
        *rows,
        *rows[:5],
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("one word", "o " * 5_000),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("per_language", "longest", "least"), [(2_000, 3, 10), (7, 4, 2)]
)
def test_collocations_match_brute_force(spark, per_language, longest, least):
    rows = random_rows(longest)
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "group", "phrase", "score", "rank"
    )
    result = mine_collocations(docs, per_language, longest, least)
    assert collect_sorted_rows(result) == brute_force_collocations(
        rows, per_language, longest, least
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]


def test_counts_are_preserved_across_multi_hop_merges_and_wide_stripe_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(stripes, "FAN_OUT", 3)
    monkeypatch.setattr(stripes, "TEXT_BYTES_PER_BUCKET", 2_000)
    rows = [
        (
            "en",
            " ".join(f"the w{(7 * doc_id + position) % 500}" for position in range(50)),
        )
        for doc_id in range(100)
    ]
    merged = stripes.count_stripes(
        create_df(spark, "group string, text string", rows), 3, 1
    ).collect()
    bands = [row for row in merged if row.prefix == "the"]
    assert len(bands) > 20 and max(len(band.extensions) for band in bands) < 50
    assert sum(band.total for band in bands) == 5_000
    assert sorted(
        entry for band in bands for entry in band.extensions.items()
    ) == sorted(
        Counter(word for _, text in rows for word in text.split()[1::2]).items()
    )
    assert [
        (row.total, row.strongest, row.extensions)
        for row in merged
        if row.prefix == "the w49"
    ] == [(15, 14, {"the": 14})]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 3 * 10**13 + 1
    totals = {"x": count + 1, "y z": count, "x y": count, "z": count + 2}
    scored = collocations._score_weakest_split(
        create_df(
            spark, "lang string, phrase string, a long", [("en", "x y z", count)]
        ),
        create_df(
            spark,
            "lang string, phrase string, total long",
            [("en", *entry) for entry in totals.items()],
        ),
    )
    assert collect_sorted_rows(scored, "l", "r", "score") == [
        (count + 1, count, 999_999)
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(create_df(spark, DOCUMENT_SCHEMA, rows)).collect() == []
