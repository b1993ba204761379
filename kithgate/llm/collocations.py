"""Mine collocations (phrases of strongly associated words) per language.

All statistics come from n-gram count stripes (see `stripes`). A stripe's entries are the candidate phrases with
their counts, its sum is the frequency of its prefix, and its maximum shows whether a phrase mostly occurs as
the prefix of a longer one.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgate.llm.frames import sanitize_text
from kithgate.llm.language import UNDETERMINED
from kithgate.llm.stripes import count_stripes
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import Staged, stage_as_table

# In each round of top-k selection, a bucket receives about this many times the number of phrases it keeps.
TOP_K_FAN_IN = 8

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2_000,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_pct: int = 50,
) -> DataFrame:
    """Return the `top_k` phrases per `lang` with a 1-based `rank`. See `score_phrases` for other options and columns.

    Phrases are ordered by score and then count, both descending, with ties broken by the phrase's bytes.
    """
    if top_k < 1:
        raise ValueError("at least one phrase must be asked for")
    ranked = _top_k_per_language(
        stage_as_table(score_phrases(docs, max_words, min_count, subsumption_pct)),
        top_k,
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, subsumption_pct: int = 50
) -> DataFrame:
    """Score each `phrase` of two to `max_words` words that occurs `a` >= `min_count` times in the `text` of a `lang`.

    ASCII letters are lowercased, and phrases stop at punctuation and line breaks. Splitting a phrase in two gives
    parts that occur `l` and `r` times. Its `score`, in millionths, is the minimum of a * a / (l * r) over all splits,
    with ties going to the first. `n` is the language's total word count. A phrase is dropped if a longer one that
    contains it, and also reaches `min_count`, accounts for at least `subsumption_pct` percent of its occurrences.

    A null `lang` is treated as 'und', and null or empty text has no words. Rows are not deduplicated and text is
    not truncated. Other columns are ignored, and empty input produces empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    language = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED)
    )
    texts = docs.select(language.alias("group"), sanitize_text("text").alias("text"))
    stripes = stage_as_table(
        count_stripes(texts, max_words, min_count)
    ).frame.withColumnRenamed("group", "lang")
    prefix_counts = stage_as_table(
        stripes.groupBy("lang", F.col("prefix").alias("phrase")).agg(
            F.sum("total").alias("total"), F.max("strongest").alias("as_start")
        )
    ).frame
    candidates = (
        stripes.where("prefix != ''")
        .selectExpr("lang", "prefix", "explode(extensions) AS (word, a)")
        .selectExpr("lang", "prefix || ' ' || word AS phrase", "a")
    )
    by_suffix = candidates.groupBy(
        "lang", F.expr("substring(phrase, instr(phrase, ' ') + 1) AS phrase")
    )
    unsubsumed = (
        candidates.join(prefix_counts.drop("total"), _PHRASE_KEY, "left")
        .join(by_suffix.agg(F.max("a").alias("as_end")), _PHRASE_KEY, "left")
        .where(
            f"(100 * nullif(greatest(as_start, as_end), 0) >= {subsumption_pct:d} * a) IS NOT TRUE"
        )
    )
    word_totals = prefix_counts.where("phrase = ''").selectExpr("lang", "total AS n")
    return skew_join(
        _score_weakest_split(unsubsumed, prefix_counts.select(*_PHRASE_KEY, "total")),
        word_totals,
        ["lang"],
    )


def _score_weakest_split(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    splits = (
        candidates.selectExpr(*_PHRASE_KEY, "a", "size(split(phrase, ' ')) AS words")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
        .selectExpr("*", "substring_index(phrase, ' ', cut) AS start")
        .selectExpr("*", "substring_index(phrase, ' ', cut - words) AS rest")
    )
    for part_column, count_column in (("start", "l"), ("rest", "r")):
        splits = skew_join(
            splits,
            totals.toDF("lang", part_column, count_column),
            ["lang", part_column],
        )
    score_expr = (
        "(CAST(a AS decimal(38, 0)) * a * 1000000) DIV (CAST(l AS decimal(38, 0)) * r)"
    )
    weakest = splits.groupBy(*_PHRASE_KEY, "a").agg(
        F.expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest")
    )
    return weakest.select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score")


def _top_k_per_language(scored: Staged, top_k: int) -> DataFrame:
    """Select the `top_k` phrases per language in rounds of hash buckets, so that no task sorts a whole language."""
    phrases = scored.frame
    num_buckets = ceil(scored.rows / top_k)
    while True:
        num_buckets = max(ceil(num_buckets / TOP_K_FAN_IN), 1)
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), num_buckets)
        )
        rank = F.row_number().over(
            bucket_window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        phrases = phrases.withColumn("rank", rank).where(F.col("rank") <= top_k)
        if num_buckets == 1:
            return phrases
