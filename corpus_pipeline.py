"""Build training tokens from raw documents: filter by language and toxicity, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output and the source directory. The two classifiers
are trained on the tables in that directory. Every stage reads full texts regardless of length and returns an empty
result for empty input. All stages except the last pass extra columns through, regardless of their names.

When run as a script, it publishes each stage to a store and resumes after the last published stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgate import Store, build_session
from kithgate.llm import bpe, jaccard, language, mixing, toxicity
from kithgate.llm.frames import read_table
from kithgate.llm.queries import SOURCE_WEIGHTS, build_toxicity_chain
from kithgate.plans.staging import scratch_scope, stage_as_table

# Spark config key listing the languages to keep, such as 'en,de'. Defaults to all languages in the corpus.
LANGUAGES_SETTING = "spark.kithgate.corpus.languages"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not identified as being in a target language, including null and empty texts.

    Rows are classified independently, so duplicates are kept. Texts on which two languages tie are also kept.
    """
    filters = language.train_language_filters(read_table(spark, sf_dir, "documents"))
    target_languages = spark.conf.get(LANGUAGES_SETTING, None)
    return language.filter_by_language(
        docs, filters, target_languages.split(",") if target_languages else None
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain labels toxic. Null and empty texts and duplicate rows are kept."""
    return toxicity.drop_toxic(docs, build_toxicity_chain(spark, sf_dir), "toxic")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts never match and are kept. Rows with a null id are dropped; rows sharing an id count once.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop and truncate documents so that each source contributes its target share of words.

    A null source is a separate source. Null and empty texts have no words and are dropped. Duplicate rows each count.
    """
    mixed = mixing.materialize_mix(
        mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original text.

    Null and empty texts have no ids. Duplicate rows are kept and extra columns are dropped.
    """
    return bpe.round_trip(docs, bpe.load_vocabulary()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded <=> binary(ifnull(text, '')) AS is_lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_as_table(apply_stage(spark, docs, sf_dir)).frame
    return docs


def publish(store: Store, sf_dir: str) -> dict[str, int]:
    """Like `run`, but publish each result to a store table named after the stage. Return the row count per stage.

    Stages published by an earlier run are skipped, so a store can hold only one corpus.
    """
    version = store.latest()
    if version.marks.get("corpus", sf_dir) != sf_dir:
        raise ValueError(
            f"{store.root} already holds the stages of {version.marks['corpus']}"
        )
    docs = read_table(store.spark, sf_dir, "documents")
    row_counts = {}
    for name, apply_stage in STAGES:
        if not version.has(name):
            with scratch_scope(store.spark):
                version = version.publish(
                    {name: apply_stage(store.spark, docs, sf_dir)}, {"corpus": sf_dir}
                )
        docs = version.read(name)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Publish any stages missing from the store and print the row count of every stage."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--store", required=True, help="folder that receives the result of each stage"
    )
    parser.add_argument(
        "--languages",
        help="those to keep, such as en,de (default: all that the corpus has)",
    )
    args = parser.parse_args()
    spark = build_session(
        settings={LANGUAGES_SETTING: args.languages} if args.languages else None
    )
    for name, row_count in publish(Store(spark, args.store), args.source).items():
        print(f"{name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
