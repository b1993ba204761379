import re
from random import Random

import pytest

from kithgate import Store
from kithgate.llm import line_dedup
from kithgate.llm.line_dedup import LineIndex, drop_repeated_lines, line_digests
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import create_df, get_physical_plan, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

LINES = [
    *(
        "",
        "short",
        "nine char",
        " ten chars! ",
        "\tTEN CHARS!\r",
        "\vten chars!\f",
        "ten  chars!",
        " ten chars!",
    ),
    *(
        "Éé and so on",
        "éé and so on",
        "Éé AND so on",
        "🙂" * 9,
        "🙂" * 10,
        "K is not a K",
        "k is not a K",
    ),
]


def brute_force_line_dedup(texts: dict[int, str | None]) -> list[tuple]:
    first_doc_by_line, expected = {}, []
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        normalized = [line.encode().strip().lower().decode() for line in lines]
        retained = [
            line
            for line, key in zip(lines, normalized)
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return sorted(expected)


def random_texts(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    lines = [*LINES, *(f"the line number {i}" for i in range(3 * count))]
    return ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.concurrent
@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_duplicate_lines_only_in_first_document(spark, batches):
    many_lines = "\n".join(f"one of many: {i}" for i in range(40_000))
    texts = [
        *random_texts(1, 60),
        *EDGE_CASE_TEXTS,
        "\n".join(LINES * 2),
        *EDGE_CASE_TEXTS,
        *LINES,
        *random_texts(2, 60),
    ]
    texts = dict(
        zip([-(2**63), *range(len(texts) + 1), 2**63 - 1], [*texts, *[many_lines] * 3])
    )
    rows = [
        *Random(3).sample(sorted(texts.items()), len(texts)),
        (7, texts[7]),
        (None, "ten chars!"),
    ]
    deduplicated = drop_repeated_lines(
        with_clashing_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows), "n_lines", "lines"
        ),
        10,
        batches,
    )
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts)
    assert deduplicated.columns == ["doc_id", "text", "n_lines", "lines", "n_dropped"]
    assert not re.search("Python|Arrow", get_physical_plan(deduplicated))


@pytest.mark.concurrent
@pytest.mark.parametrize("texts", [[], [None, "short", "short"]])
def test_keeps_lines_below_min_length(spark, texts):
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, texts))
    ) == brute_force_line_dedup(dict(enumerate(texts)))


def test_incremental_dedup_joins_levelled_runs_without_shuffling_them(
    session_with, tmp_path
):
    spark = session_with(
        {**line_dedup._SORTED_BUCKET_SCAN_CONF, "spark.sql.shuffle.partitions": 2}
    )
    batches = [
        dict(enumerate(random_texts(batch_id, 8 + 3 * batch_id), 100 - 30 * batch_id))
        for batch_id in range(5)
    ]

    def open_index() -> LineIndex:
        return LineIndex(Store(spark, str(tmp_path)), buckets=2, runs_per_level=2)

    def deduplicate_batch(batch_id: int) -> list[tuple]:
        return collect_sorted_rows(
            open_index().deduplicate(
                f"day{batch_id}",
                create_df(spark, DOCUMENT_SCHEMA, batches[batch_id].items()),
            )
        )

    results, run_counts = zip(
        *(
            (deduplicate_batch(batch_id), [*map(len, open_index().levels)])
            for batch_id in range(5)
        )
    )
    assert sorted(sum(results, [])) == brute_force_line_dedup(
        {doc_id: text for batch in batches for doc_id, text in batch.items()}
    )
    assert run_counts == ([1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1])
    assert (
        deduplicate_batch(2) == results[2]
        and Store(spark, str(tmp_path)).latest().number == 5
    )

    plan = get_physical_plan(open_index().unseen(line_digests(documents(spark, LINES))))
    assert [
        len(re.findall(node, plan))
        for node in ("SortMergeJoin .*LeftAnti", "Exchange", r"Sort \[")
    ] == [2, 1, 1]
