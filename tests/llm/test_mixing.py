from collections import Counter

from pyspark.sql import functions as F

from kithgate.llm.mixing import cyclic_weights, materialize_mix, plan_mix
from kithgate.llm.prefix_sums import PrefixSums
from tests.llm.corpora import LONG_TEXT, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def corpus(spark, **words_per_source):
    """Create ten-word documents that add up to the given word count for each source."""
    sources = [
        source for source, total in words_per_source.items() for _ in range(total // 10)
    ]
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, source, "a b c d e\tf g\nh  i j ")
            for doc_id, source in enumerate(sources)
        ],
    )


def create_weights_df(spark, **weights):
    return create_df(spark, "source string, weight double", weights.items())


def summarize_by_source(plan):
    return collect_sorted_rows(
        plan.groupBy("source").agg(F.round(F.max("target"), 6), F.sum("taken"))
    )


def test_prefix_sums_match_window_sum_and_split_skewed_key_across_partitions(
    large_spark,
):
    df = large_spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS owner", "xxhash64(id) AS key"
    )
    result = PrefixSums(df, ["owner"], "id").before_each_row("before", "id")
    expected = df.selectExpr("*", "sum(id) OVER (PARTITION BY owner ORDER BY key) - id")
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
    rows = result.selectExpr(
        "owner", "before", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in rows if row.owner is None}) > 1


def test_weights_cycle_through_sources_by_code_point_with_null_last(any_spark):
    docs = create_df(
        any_spark, "source string", [("é",), (None,), ("b",), ("B",), ("b",), ("",)]
    )
    assert collect_sorted_rows(cyclic_weights(docs, [5, 2, 1])) == [
        (None, 2),
        ("", 5),
        ("B", 2),
        ("b", 1),
        ("é", 5),
    ]


def test_redistributes_unused_budget_from_capped_sources(any_spark):
    # Capping a at 30 raises b's target from 212 to 252, above its cap of 240, so c and d split the remaining 730 at 3:1.
    docs = corpus(any_spark, a=10, b=80, c=300, d=610)
    plan = plan_mix(docs, create_weights_df(any_spark, a=1.2, b=1.4, c=3, d=1))
    assert summarize_by_source(plan) == [
        ("a", 30, 30),
        ("b", 240, 240),
        ("c", 547.5, 548),
        ("d", 182.5, 183),
    ]
    assert Counter(collect_sorted_rows(plan.where("source = 'c'"), "taken")) == {
        (20,): 24,
        (18,): 1,
        (10,): 5,
    }


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark, large_spark):
    mixes = []
    for session in (spark, large_spark):
        docs = with_clashing_columns(
            corpus(session, a=30, b=200, c=50),
            "size",
            "taken",
            "key",
            "document",
            "epoch",
        )
        mixed = materialize_mix(
            plan_mix(docs, create_weights_df(session, a=1, b=1, c=0), budget=134)
        )
        assert mixed.columns == docs.columns
        mixes.append(collect_sorted_rows(mixed, "source", "doc_id", "text"))
    assert mixes[0] == mixes[1]
    assert Counter((source, text) for source, _, text in mixes[0]) == {
        **{(source, "a b c d e\tf g\nh  i j "): 6 for source in "ab"},
        **{(source, "a b c d e\tf g"): 1 for source in "ab"},
    }


def test_handles_nulls_duplicates_and_long_texts(spark):
    rows = [
        (None, None, "a b"),
        (1, None, "a b c"),
        (1, None, "a b c"),
        (2, "empty", None),
        (3, "empty", ""),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, [*rows, (4, "long", LONG_TEXT)])
    plan = plan_mix(docs, cyclic_weights(docs, [1]))
    assert collect_sorted_rows(plan, "doc_id", "size", "source_size", "taken") == [
        *(
            (None, 2, 6, 6),
            (1, 2, 6, 6),
            (1, 2, 6, 6),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
            (4, 60_000, 60_000, 59_988),
        )
    ]


def test_max_epochs_caps_budget_with_custom_size_column(spark):
    plan = plan_mix(
        corpus(spark, a=20),
        create_weights_df(spark, a=1),
        budget=10**12,
        max_epochs=2,
        size=F.lit(7),
    )
    assert summarize_by_source(plan) == [("a", 28, 28)]


def test_empty_input(spark):
    docs = corpus(spark)
    assert materialize_mix(plan_mix(docs, cyclic_weights(docs, [1]))).collect() == []
