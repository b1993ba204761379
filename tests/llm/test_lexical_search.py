import math
import re
from collections import Counter

import numpy as np
import pytest

from kithgate.llm import lexical_search, score_tiles
from kithgate.llm.lexical_search import rank_documents
from kithgate.llm.score_tiles import TopKAccumulator, TermMatrix, compute_exact_scores
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows

ITEMS = "item_id string, text string"
DOCUMENTS = "doc_id long, text string"


def terms_of(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(items: dict, texts: dict, k: int) -> list[tuple]:
    docs = {
        doc_id: terms for doc_id, text in texts.items() if (terms := terms_of(text))
    }
    total_terms = sum(map(Counter.total, docs.values()))
    doc_freqs = Counter(term for terms in docs.values() for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    length_norms = {
        doc_id: 8 * (25 + 75 * terms.total() * len(docs) // total_terms)
        for doc_id, terms in docs.items()
    }

    def compute_bm25(query_terms: Counter, doc_id: int) -> int:
        matches = [
            (query_terms[term] * idf[term], docs[doc_id][term])
            for term in query_terms.keys() & docs[doc_id].keys()
        ]
        return sum(
            weight * (10**9 * tf // (1000 * tf + length_norms[doc_id]))
            for weight, tf in matches
        )

    expected = []
    for item_id, query_terms in zip(items, map(terms_of, items.values())):
        top_k = sorted((-compute_bm25(query_terms, doc_id), doc_id) for doc_id in docs)[
            :k
        ]
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(expected)


@pytest.mark.parametrize("tiny_tiles", [False, True])
def test_ranking_matches_brute_force(spark, monkeypatch, tiny_tiles):
    if tiny_tiles:
        monkeypatch.setattr(lexical_search, "ITEM_BYTES_PER_BLOCK", 5_000)
        monkeypatch.setattr(score_tiles, "ITEMS_PER_TILE", 7)
        monkeypatch.setattr(score_tiles, "DOCUMENTS_PER_TILE", 5)
    texts = [
        *(generate_text(i % 70, 5 + i % 70, vocabulary=200) for i in range(200)),
        *EDGE_CASE_TEXTS,
        "ÜNÏ_ONE-x1",
        "?!",
    ]
    texts = dict(zip(range(150, -150, -1), [*texts, *["the same text"] * 30]))
    query_texts = [
        *(generate_text(i, i % 9, vocabulary=300) for i in range(80)),
        *EDGE_CASE_TEXTS,
        "SAME same",
        "ünï X1",
    ]
    items = {f"item {i}": text for i, text in enumerate(query_texts)}
    result = rank_documents(
        with_clashing_columns(
            create_df(
                spark,
                ITEMS,
                [*items.items(), ("item 5", query_texts[5]), (None, "one")],
            ),
            "item",
        ),
        with_clashing_columns(
            create_df(
                spark, DOCUMENTS, [*texts.items(), (3, texts[3]), (None, LONG_TEXT)]
            ),
            "score",
        ),
        k=4,
    )
    assert collect_sorted_rows(result) == brute_force_search(items, texts, 4)
    assert result.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("items", "docs"),
    [
        ([], [(1, "one")]),
        ([("a", "one")], []),
        ([("a", None)], [(1, "one")]),
        ([("a", "x")], [(1, "")]),
    ],
)
def test_empty_queries_or_documents_return_no_rows(spark, items, docs):
    assert (
        rank_documents(
            create_df(spark, ITEMS, items), create_df(spark, DOCUMENTS, docs)
        ).collect()
        == []
    )


def test_scores_are_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    weights = rng.integers(0, 2**31, (3, 5_000))
    impacts = rng.integers(0, 10**6, (4, 5_000))
    scores = compute_exact_scores(
        *(
            TermMatrix.of(*np.nonzero(matrix), matrix[matrix > 0], len(matrix))
            for matrix in (weights, impacts)
        )
    )
    assert scores.min() > 2**53 and np.array_equal(scores, weights @ impacts.T)


def test_top_k_breaks_ties_by_lowest_id_across_tiles():
    rng = np.random.default_rng(1)
    top_k = TopKAccumulator(6, 5)
    scores = rng.integers(0, 3, (6, 90)) * (np.arange(6) > 0)[:, None]
    ids = rng.permutation(90)
    for tile in np.split(np.arange(90), [2, 30, 35]):
        top_k.offer(scores[:, tile], ids[tile])
    assert top_k.ids.reshape(5, 5).tolist() == [
        sorted(ids[row == 2])[:5] for row in scores[1:]
    ]
