import pytest

import corpus_pipeline
from kithgate import Store
from kithgate.llm.frames import read_table
from kithgate.plans.staging import stage_as_table
from kithgate.sources.tables import table_path
from tests.llm.corpora import replace_random_words, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def make_corpus(spark, tmp_path):
    def write_corpus(documents, labels):
        docs = with_clashing_columns(
            create_df(spark, DOCUMENT_SCHEMA, documents),
            "score",
            "size",
            "ids",
            "component_id",
        )
        docs.coalesce(2).write.parquet(table_path(str(tmp_path), "documents"))
        create_df(spark, LABEL_SCHEMA, labels).coalesce(1).write.parquet(
            table_path(str(tmp_path), "labels")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, make_corpus):
    # "zurqy" is a synthetic stand-in for a toxic word.
    texts = {
        doc_id: generate_text(doc_id, 80, vocabulary=300) + " zurqy" * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    texts |= {
        100: None,
        101: "",
        102: "1 2 3",
        103: "漢字 " * 20,
        104: texts[1],
        105: replace_random_words(texts[2], 0, 1),
    }
    texts |= {106: generate_text(106, 40_000, vocabulary=300)}
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id < 100 else None,
            ["a", "b", None][doc_id % 3],
            None,
        )
        for doc_id, text in texts.items()
    ]
    source = make_corpus(
        [*rows, rows[3]], [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(80)]
    )

    docs = read_table(spark, source, "documents")
    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == read_table(spark, source, "documents").columns
        docs = stage_outputs[name] = stage_as_table(
            apply_stage(spark, docs, source)
        ).frame
    ids = {
        name: [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for name, df in stage_outputs.items()
    }

    non_toxic_ids = [doc_id for doc_id in range(100) if doc_id % 5]
    assert ids["language_id"] == sorted([*range(100), 3, 104, 105, 106])
    assert ids["toxicity"] == sorted([*non_toxic_ids, 3, 104, 105, 106])
    assert ids["ngram_jaccard_join"] == [*non_toxic_ids, 106]
    mixed = stage_outputs["source_mixing"].collect()
    assert (
        sum(len(row.text.split()) for row in mixed) == 80 * len(non_toxic_ids) + 40_000
    )
    assert ids["source_mixing"].count(3) == 3 and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert ids["byte_bpe"] == ids["source_mixing"] and set(
        collect_sorted_rows(docs, "is_lossless")
    ) == {(True,)}


def test_each_stage_handles_edge_case_rows_in_isolation(spark, make_corpus):
    text = generate_text(0, 80, vocabulary=300)
    rows = [
        (1, None, None, None, None),
        (2, "", "xx", None, 0),
        *[(3, text, "xx", None, None)] * 2,
    ]
    source = make_corpus([*rows, (4, text, None, None, None)], [(3, None, None)])
    docs = read_table(spark, source, "documents")
    stage_outputs = {
        name: collect_sorted_rows(stage(spark, docs, source), "doc_id")
        for name, stage in corpus_pipeline.STAGES
    }
    assert {
        name: [doc_id for (doc_id,) in id_rows]
        for name, id_rows in stage_outputs.items()
    } == {
        "language_id": [3, 3, 4],
        "toxicity": [1, 2, 3, 3, 4],
        "ngram_jaccard_join": [1, 2, 3],
        "source_mixing": [3, 3, 4],
        "byte_bpe": [1, 2, 3, 3, 4],
    }


def test_language_allowlist_is_read_from_session_config(session_with, make_corpus):
    spark = session_with({corpus_pipeline.LANGUAGES_SETTING: "xx,zz"})
    alphabets = {"xx": "abcdef", "yy": "ghijkl", "zz": "mnopqr"}
    rows = [
        (doc_id, generate_text(doc_id, 200, alphabets[lang], 50), lang, None, None)
        for doc_id, lang in enumerate(alphabets)
    ]
    source = make_corpus(rows, [])
    filtered = corpus_pipeline.keep_known_languages(
        spark, read_table(spark, source, "documents"), source
    )
    assert collect_sorted_rows(filtered, "lang") == [("xx",), ("zz",)]


def test_empty_input(spark, make_corpus):
    assert corpus_pipeline.run(spark, make_corpus([], [])).collect() == []


def test_interrupted_run_resumes_after_last_published_stage(
    spark, make_corpus, tmp_path_factory, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def make_filter_stage(condition):
        return lambda _spark, docs, _source: docs.where(condition)

    source = make_corpus([(doc_id, "text", "xx", "a", 4) for doc_id in range(4)], [])
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 0")), ("second", interrupt)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(store, source)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", interrupt), ("second", make_filter_stage("doc_id < 3"))],
    )
    assert corpus_pipeline.publish(store, source) == {"first": 3, "second": 2}
    assert collect_sorted_rows(store.latest().read("second"), "doc_id") == [(1,), (2,)]
    with pytest.raises(ValueError, match="already holds"):
        corpus_pipeline.publish(store, f"{source}/other")
