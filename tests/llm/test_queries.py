"""Test the built-in corpus queries against DuckDB SQL or pure Python reference implementations."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import cycle
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest

from kithgate.llm import queries, queries_sql
from kithgate.sources.tables import table_path


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "nearest_vectors",
        "phrase_collocations",
        "deduplicated_lines",
        "benchmark_matches",
    ],
)
def test_query_matches_duckdb_reference(spark, data_folder, name):
    source = str(data_folder / "sf0.01")
    result = getattr(queries, name)(spark, source)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(source, table)}'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result.columns == expected.columns
        assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def read_rows_by_id(source: str, table: str) -> dict[int, dict]:
    return {
        next(iter(row.values())): row
        for row in pq.read_table(table_path(source, table)).to_pylist()
    }


def check_toxicity(result, source: str) -> None:
    labels = read_rows_by_id(source, "labels")
    assert sorted(row.doc_id for row in result) == sorted(
        read_rows_by_id(source, "documents")
    )
    num_correct = sum(
        row.is_toxic == labels[row.doc_id]["toxic"]
        for row in result
        if row.doc_id in labels
    )
    assert num_correct > 0.97 * len(labels)


def check_mix(result, source: str) -> None:
    docs = read_rows_by_id(source, "documents")
    totals = Counter()
    sampled = Counter()
    sizes = {
        doc_id: len((row["text"] or "").encode().split())
        for doc_id, row in docs.items()
    }
    for row in result:
        assert 0 <= row.taken <= 3 * row.size
        totals[row.source] += sizes[row.doc_id]
        sampled[row.source] += row.taken
    weights, capped = (
        dict(
            zip(sorted(totals, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
        ),
        set(),
    )
    for _ in totals:
        words_per_weight = (
            totals.total() - sum(3 * totals[name] for name in capped)
        ) / sum(map(weights.get, weights.keys() - capped))
        capped |= {
            name
            for name in totals
            if words_per_weight * weights[name] > 3 * totals[name]
        }
    assert {row.doc_id: row.size for row in result} == sizes
    for row in result:
        assert (
            row.source_size == totals[docs[row.doc_id]["source"]]
            and abs(sampled[row.source] - row.target) <= 1
        )
        assert row.target == pytest.approx(
            min(words_per_weight * weights[row.source], 3 * row.source_size)
        )


def check_shards(result, source: str) -> None:
    texts = {
        doc_id: (row["text"] or "").encode()
        for doc_id, row in read_rows_by_id(source, "documents").items()
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert sorted(row[:4] for row in result) == expected
    for shard in range(8):
        shard_rows = [row for row in result if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert 8 * sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in result), rel=0.1
        )


def check_urls(result, source: str) -> None:
    pages = read_rows_by_id(source, "pages")
    assert sorted(row.page_id for row in result) == sorted(pages)
    for row in result:
        host, path = urlsplit(pages[row.page_id]["url"])[1:3]
        matching_rules = {
            rule["host"] + rule["path"]: rule["verdict"]
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule['host']}")
            and path.startswith(rule["path"])
        }
        rule = max(matching_rules, key=len, default=None)
        assert row[1:5] == (host.lower(), path, rule, matching_rules.get(rule, "allow"))


def check_archive(result, source: str) -> None:
    payloads = {
        page_id: (row["html"] or "").encode()
        for page_id, row in sorted(read_rows_by_id(source, "pages").items())
    }
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        record_fields = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert sorted(map(tuple, result)) == expected


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("query", "check"),
    [
        (queries.toxicity_scores, check_toxicity),
        (queries.source_mix, check_mix),
        (queries.balanced_shards, check_shards),
        (queries.url_verdicts, check_urls),
        (queries.archived_pages, check_archive),
    ],
)
def test_query_matches_python_reference(spark, data_folder, query, check):
    source = str(data_folder / "sf0.01")
    check(query(spark, source).collect(), source)
