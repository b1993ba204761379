"""Queries that run each corpus operator on a full table in a source directory, using production parameters."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgate.llm import bpe, language, maxscore, mixing, sharding, toxicity, url_filter
from kithgate.llm.collocations import mine_collocations
from kithgate.llm.frames import read_table
from kithgate.llm.jaccard import JaccardJoin
from kithgate.llm.lexical_search import rank_documents
from kithgate.llm.line_dedup import drop_repeated_lines
from kithgate.llm.warc import WebArchive
from kithgate.plans.staging import new_scratch_path, stage_as_table

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]

# Pages have no capture timestamp, so their WARC records use the export time.
EXPORTED_AT = datetime(2024, 7, 1, tzinfo=UTC)


def build_toxicity_chain(spark: SparkSession, source: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on the two labeled categories: low quality, then toxic."""
    labels = read_table(spark, source, "labels").selectExpr(
        "doc_id", "1 - quality AS low_quality", "toxic"
    )
    return toxicity.train_toxicity_chain(
        read_table(spark, source, "documents"), labels, ["low_quality", "toxic"]
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    scored = toxicity.score_toxicity(
        read_table(spark, source, "documents"), build_toxicity_chain(spark, source)
    )
    is_toxic = F.col("toxic_score") >= toxicity.TOXICITY_THRESHOLD
    return scored.select(
        "doc_id", is_toxic.alias("is_toxic"), "toxic_score", "low_quality_score"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix of at most three epochs."""
    docs = read_table(spark, source, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return (
        JaccardJoin(read_table(spark, source, "documents"))
        .components()
        .drop("class_id")
    )


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, source, "documents"), bpe.load_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding by quantized inner product, excluding self-matches."""
    vectors = maxscore.quantize(read_table(spark, source, "embeddings"))
    neighbors = maxscore.top_k(
        vectors, vectors.where("id % 100 = 0"), k=10, skip_own_id=True
    )
    return neighbors.withColumnRenamed("item_id", "vec_id")


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    texts = read_table(spark, source, "documents").selectExpr(
        "doc_id", "binary(ifnull(text, '')) AS bytes"
    )
    docs = stage_as_table(
        texts.selectExpr(
            "doc_id",
            "length(bytes) + 1 AS size",
            "crc32(bytes) AS text_crc32",
            "unhex(sha2(bytes, 256)) AS digest",
        )
    ).frame
    assignments = sharding.assign_shards(
        docs, sharding.equal_value_links(docs, "digest"), SHARDS
    )
    return assignments.join(docs.select("doc_id", "text_crc32"), "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through its aliases."""
    pages = read_table(spark, source, "pages")
    links = url_filter.extract_declared_links(pages).union(
        url_filter.infer_redirects(pages)
    )
    verdicts = url_filter.filter_urls(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES)), links
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "reason")


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, using filters trained without the `held_out` third of the corpus."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 3 = 1")
    )
    filters = language.train_language_filters(docs.where("NOT held_out"))
    return language.identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages, read them back through the capture index, and return their record metadata."""
    pages = read_table(spark, source, "pages")
    archive = WebArchive(spark, new_scratch_path(spark))
    archive.write(pages, EXPORTED_AT)
    records = archive.read(pages, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    return mine_collocations(read_table(spark, source, "documents"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's original and dropped line counts, with a digest of its deduplicated text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, source, "benchmark"), read_table(spark, source, "documents")
    )
