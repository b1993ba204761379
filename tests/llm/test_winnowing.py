import re

import pytest
import xxhash
from pyspark.sql import functions as F

from kithgate.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingConfig,
    fingerprint_documents,
    jaccard_similarity,
    find_fingerprint_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

# The seed of Spark's xxhash64.
SEED = 42


def brute_force_winnow(text, config):
    """Compute reference fingerprints by hashing each k-gram from scratch and scanning every window."""
    tokens = re.findall(config.token, (text or "").lower(), re.ASCII)
    hashes = []
    for start in range(max(len(tokens) - config.k + 1, bool(tokens))):
        kgram_hash = 0
        for token in tokens[start : start + config.k]:
            kgram_hash = (
                kgram_hash << 1 | kgram_hash >> 63
            ) % 2**64 ^ xxhash.xxh64_intdigest(token.encode(), SEED)
        hashes.append(kgram_hash - 2**64 * (kgram_hash >= 2**63))
    starts = range(max(len(hashes) - config.window + 1, bool(hashes)))
    windows = (range(len(hashes))[start : start + config.window] for start in starts)
    selected_positions = {
        min(window, key=lambda position: (hashes[position], -position))
        for window in windows
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


@pytest.mark.parametrize(
    "scheme",
    [
        WinnowingConfig(),
        WinnowingConfig(1, 1),
        WinnowingConfig(3, 7),
        WinnowingConfig(12, 25, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_brute_force_winnowing(spark, scheme):
    texts = [
        *(generate_text(length, length) for length in range(1, 60)),
        "a b " * 40,
        "same " * 30,
        *EDGE_CASE_TEXTS[:-1],
    ]
    texts += EDGE_CASE_TEXTS[-1:] * (scheme == WinnowingConfig())
    result_df = fingerprint_documents(
        with_clashing_columns(documents(spark, texts), "fingerprint", "hash"), scheme
    )
    assert [
        fingerprint
        for _, fingerprint in collect_sorted_rows(result_df, "doc_id", "fingerprint")
    ] == [brute_force_winnow(text, scheme) for text in texts]


def test_breaks_ties_by_rightmost_position(spark):
    result_df = fingerprint_documents(
        documents(spark, ["a " * 7]), WinnowingConfig(2, 4)
    )
    assert collect_sorted_rows(result_df, "fingerprint.position") == [([3, 4, 5],)]


def test_every_shared_span_of_guaranteed_length_matches_at_correct_offset(spark):
    config = WinnowingConfig()
    source_tokens = [f"w{i}" for i in range(60)]
    starts = range(len(source_tokens) - config.guarantee + 1)
    excerpts = [
        " ".join(
            [f"x{start}", *source_tokens[start : start + config.guarantee], f"y{start}"]
        )
        for start in starts
    ]
    short_excerpt = " ".join(["p", *source_tokens[: config.k - 1], "q"])
    matches = collect_sorted_rows(
        find_fingerprint_matches(
            documents(spark, [" ".join(source_tokens), *excerpts, short_excerpt])
        )
    )
    assert {
        (doc_id, first_pos - pos)
        for doc_id, pos, first_doc_id, first_pos in matches
        if first_doc_id == 0
    } == {(start + 1, start - 1) for start in starts}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(None, "a"), (1, "a"), (1, "a"), (2, "A"), (2, "A"), (3, None)],
    )
    assert fingerprint_documents(docs_df).count() == 6
    assert collect_sorted_rows(find_fingerprint_matches(docs_df)) == [(2, 0, 1, 0)]
    assert collect_sorted_rows(find_fingerprint_matches(documents(spark, []))) == []


def test_jaccard_similarity(spark):
    rows = [(0, [1, 2, 3], [2, 3, 4]), (1, [], []), (2, [1], [])]
    pairs_df = create_df(spark, "id int, own array<long>, other array<long>", rows)
    assert collect_sorted_rows(
        pairs_df.select("id", jaccard_similarity(F.col("own"), F.col("other")))
    ) == [(0, 0.5), (1, 1.0), (2, 0.0)]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_folder):
    plan = get_physical_plan(
        fingerprint_documents(
            spark.read.parquet(str(data_folder / "sf0.001" / "documents.parquet"))
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)
