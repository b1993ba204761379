import random
import re
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgate.llm import shingles
from kithgate.llm.jaccard import JaccardJoin, drop_near_duplicates
from kithgate.llm.jaccard_screen import (
    SLICES_PER_GROUP,
    find_candidate_slices,
    compute_short_signature,
)
from kithgate.llm.jaccard_tiles import Tile
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def shingle_set(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, width, threshold):
    sets = [shingle_set(text, width) for text in texts]
    return [
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if left
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    ]


def brute_force_components(texts, width, threshold):
    labels = list(range(len(texts)))
    for left_id, right_id, *_ in brute_force_similar_pairs(texts, width, threshold):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_set(text, width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicate_texts():
    """Generate near-duplicates above and below the threshold, an edit chain, nested prefixes and shared boilerplate."""
    boilerplate, base, chain_text = (
        generate_text(1, 60),
        generate_text(2, 120),
        generate_text(3, 100),
    )
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(60)]
    texts += [
        chain_text := replace_random_words(chain_text, 100 + step, 1)
        for step in range(15)
    ]
    texts += [
        " ".join(generate_text(4, 200).split()[:length])
        for length in (4, 5, 8, 9, 10, 12, 14, 44, 54, 66, 67, 150, 200)
    ]
    texts += [f"{boilerplate} {generate_text(200 + seed, seed)}" for seed in range(30)]
    texts += [
        base.upper(),
        "É b",
        "é b",
        "A  b\n",
        "a b",
        *EDGE_CASE_TEXTS[:-1],
        None,
        "",
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\x0b\x1c ", max_size=30), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist()) for hashes in shingles.shingle_sets(pa.array(texts), width)
    ]
    unhashed = [shingle_set(text, width) for text in texts]
    assert [len(left & right) for left in hashed for right in hashed] == [
        len(left & right) for left in unhashed for right in unhashed
    ]


def test_signatures_give_tight_upper_bounds_on_overlap():
    texts = [
        replace_random_words(generate_text(0, 200), seed, seed) for seed in range(25)
    ]
    sets = shingles.shingle_sets(pa.array(texts), 5)
    rows = {
        "doc_id": range(25),
        "label": range(25),
        "shingles": [hashes.tobytes() for hashes in sets],
    }
    tile = Tile(
        pa.table(
            rows
            | dict.fromkeys(("block", "slice", "low_slice", "high_slice"), [0] * 25)
        ),
        Fraction(4, 5),
    )
    bounds = np.sort(
        [tile.overlap_bounds(row, np.arange(25)) for row in range(25)], axis=None
    )
    overlaps = np.sort(
        [len(np.intersect1d(left, right)) for left in sets for right in sets]
    )
    assert np.all(bounds >= overlaps) and np.all(bounds <= overlaps + 35)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("session", "width", "threshold", "slice_weight"),
    [
        ("small", 5, 0.8, 500_000),
        ("large", 5, 0.8, 2_500),
        ("small", 2, 0.5, 2_000),
        ("small", 3, 1.0, 500_000),
    ],
)
def test_pairs_and_components_match_brute_force(
    sessions, session, width, threshold, slice_weight
):
    texts = generate_near_duplicate_texts()
    join = JaccardJoin(
        documents(sessions[session], texts), width, threshold, slice_weight
    )
    components = collect_sorted_rows(
        join.components(), "doc_id", "n_shingles", "component_id"
    )
    assert components == brute_force_components(texts, width, threshold)
    class_ids = {
        class_id for (class_id,) in collect_sorted_rows(join.classes(), "class_id")
    }
    assert collect_sorted_rows(join.pairs()) == [
        pair
        for pair in brute_force_similar_pairs(texts, width, threshold)
        if set(pair[:2]) <= class_ids
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from(["0.1", "0.5", "0.8", "1"]),
    st.integers(0, 1),
)
def test_candidate_filter_has_no_false_negatives_across_signature_widths(
    rng, threshold, high_group
):
    threshold, hash_pool = Fraction(threshold), [
        rng.getrandbits(64) for _ in range(600)
    ]
    sets = [
        set(hash_pool[: rng.choice([1, 4, 5, 60, 64, 65, 75, 128, 160, 161, 480, 600])])
        for _ in range(90)
    ]
    slices = [
        rng.randrange(2) + SLICES_PER_GROUP * rng.randint(0, high_group) for _ in sets
    ]
    labels = [rng.randrange(30) for _ in sets]
    rows = {
        "doc_id": range(len(sets)),
        "label": labels,
        "slice": slices,
        "n_shingles": [len(hashes) for hashes in sets],
        "signature": [
            compute_short_signature(np.array([*hashes], np.uint64), threshold)
            for hashes in sets
        ],
    }
    group_columns = {
        name: [value] * len(sets)
        for name, value in (("block", 0), ("low_sheet", 0), ("high_sheet", high_group))
    }
    candidates = find_candidate_slices(
        pa.table(rows | group_columns), threshold
    ).to_pylist()
    assert {(row["doc_id"], row["wanted"]) for row in candidates} >= {
        (left_id, slices[right_id])
        for left_id, right_id in permutations(range(len(sets)), 2)
        if labels[left_id] != labels[right_id]
        and slices[left_id] // SLICES_PER_GROUP + slices[right_id] // SLICES_PER_GROUP
        == high_group
        and Fraction(
            len(sets[left_id] & sets[right_id]), len(sets[left_id] | sets[right_id])
        )
        >= threshold
    }


def test_templated_pages_keep_all_matches_and_shuffle_few_shingle_sets(
    spark, monkeypatch
):
    def screened_spy(join: JaccardJoin, unresolved):
        screening_results.append(original_screened(join, unresolved))
        return screening_results[-1]

    rng = random.Random(1)
    original_screened = JaccardJoin._screened
    screening_results = []
    slot_values = [rng.choices(range(4), k=40) for _ in range(500)]
    slot_values += [
        [
            (value + (slot < page % 7)) % 4
            for slot, value in enumerate(slot_values[page])
        ]
        for page in range(28)
    ]
    texts = [
        " ".join(f"a{slot} b c d {slot}={value}" for slot, value in enumerate(page))
        for page in slot_values
    ]
    monkeypatch.setattr(JaccardJoin, "_screened", screened_spy)
    components = JaccardJoin(documents(spark, texts), slice_weight=5_000).components()
    expected = brute_force_components(texts, 5, 0.8)
    assert (
        collect_sorted_rows(components, "doc_id", "n_shingles", "component_id")
        == expected
    )
    assert 10 < sum(doc_id != component for doc_id, _, component in expected) < 28
    shuffled_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(screening_results[0].frame, "doc_id")
    }
    assert shuffled_ids and shuffled_ids <= {*range(28), *range(500, 528)}


def test_skipping_counts_for_hot_shingles_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_FROM", 10)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 100)
    texts = generate_near_duplicate_texts()
    components = JaccardJoin(documents(spark, texts).repartition(2)).components()
    assert collect_sorted_rows(
        components, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, 5, 0.8)


def test_drop_near_duplicates_keeps_lowest_id_rows_intact_on_edge_cases(spark):
    shared_prefix_text = f"{LONG_TEXT[:200_000]} {generate_text(5, 30_000)}"
    rows = [
        (-7, LONG_TEXT),
        (-7, LONG_TEXT),
        (2**62, replace_random_words(LONG_TEXT, 1, 50)),
        (3, shared_prefix_text),
        (None, "lost"),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, "a b c d e f g h"),
        (7, "a b c d e f g h i"),
        (8, "first"),
        (8, "last"),
    ]
    docs = with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows),
        "component_id",
        "repeated",
        "count",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        rows[i] for i in (0, 3, 5, 6, 7, 10)
    ]


def test_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.pairs().collect() == []
