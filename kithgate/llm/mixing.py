"""Weighted source mixing, where each source supplies its target share of a word budget.

Documents are ordered by a hash key within each source, and a distributed prefix sum of their sizes gives their
offsets. Each source is sampled in that order, over multiple epochs if needed, until its budget is met exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.llm.prefix_sums import PrefixSums
from kithgate.plans.joins import skew_join
from kithgate.plans.ordering import with_preceding_aggregates, with_row_number, total
from kithgate.plans.staging import stage, stage_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, with sources sorted by code point and nulls last."""
    sources = stage(
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS is_unnamed")
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return with_row_number(sources, [], ["is_unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many tokens to sample from each document.

    `weights` has `source` and `weight` columns. Sources without a positive weight contribute nothing, and null is a
    valid source. `budget` is split across sources and defaults to the total corpus size. Each source is capped at
    `max_epochs` passes, and any shortfall is redistributed by weight. `size` is a document's token count and
    defaults to its word count.

    Returns one row per input row with `doc_id`, `source`, `size`, `source_size`, the source's `target`, `taken`
    (summed over epochs) and the original row, nested in the `document` struct to avoid column name collisions.
    `taken` sums to the rounded target for each source. Null and empty texts have size 0, duplicate rows and null
    ids are retained, and the result does not depend on partitioning.
    """
    token_count = F.regexp_count("text", F.lit(WORD_PATTERN)) if size is None else size
    keyed_docs = docs.select(
        "doc_id",
        "source",
        F.zeroifnull(token_count).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        F.struct("*").alias("document"),
    )
    prefix_sums = PrefixSums(keyed_docs, ["source"], "size")
    targets = _allocate_source_budgets(
        prefix_sums.totals("source_size"), weights, budget, max_epochs
    )
    full_epoch_tokens = "size * (bigint(round(target)) DIV source_size)"
    partial_epoch_tokens = (
        "least(size, greatest(bigint(round(target)) % source_size - before, 0))"
    )
    return skew_join(
        prefix_sums.before_each_row("before", "doc_id"), targets, ["source"]
    ).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"if(size = 0, 0, {full_epoch_tokens} + {partial_epoch_tokens}) AS taken",
        "document",
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Build the corpus from a word-based plan, emitting each document's original columns once per sampled epoch.

    The document that exhausts a source's budget is truncated after its last sampled word.
    """
    copies = plan.where("taken > 0").selectExpr(
        "*", "explode(sequence(0, int((taken - 1) DIV size))) AS epoch"
    )
    limit = F.expr("int(least(size, taken - epoch * size))")
    text = F.col("document.text")
    truncated = F.when(
        limit < F.col("size"),
        F.array_join(F.slice(F.split(text, WORD_END_PATTERN), 1, limit), ""),
    ).otherwise(text)
    return copies.select(
        F.col("document").withField("text", truncated).alias("document")
    ).select("document.*")


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets its weight times a shared level, up to its capacity.

    Sources saturate in order of capacity-to-weight ratio. Assuming that exactly the first n are saturated gives a
    lower bound on the level, which is exact for the correct n. The level is therefore the maximum of these bounds.
    """
    # Use decimals so that weight sums do not depend on summation order.
    positive_weights = weights.selectExpr(
        "source", "CAST(weight AS decimal(28, 12)) AS weight"
    ).where("weight > 0")
    source_weights = positive_weights.groupBy("source").agg(
        F.max("weight").alias("weight")
    )
    sources = stage(
        skew_join(sizes, source_weights, ["source"], "left").selectExpr(
            "source",
            "source_size",
            "zeroifnull(weight) AS weight",
            f"if(weight IS NULL, 0, source_size * {max_epochs}) AS most",
            "source_size / double(weight) AS stamina",
        ),
        corpus="zeroifnull(sum(source_size))",
        weight="zeroifnull(sum(weight))",
    )
    cumulative = with_preceding_aggregates(
        sources, [], ["stamina", "source"], drained=total("most"), spent=total("weight")
    )
    remaining_budget = F.lit(
        sources.observed["corpus"] if budget is None else budget
    ) - F.zeroifnull("drained")
    remaining_weight = (
        F.lit(sources.observed["weight"])
        - F.zeroifnull("spent").cast("decimal(36, 12)")
    ).cast("double")
    water_level = (
        cumulative.where("weight > 0")
        .select(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(F.col("most").cast("double"), F.col("weight") * water_level)
    return stage_as_table(
        sources.frame.select("source", "source_size", target.alias("target")).hint(
            "rebalance"
        )
    ).frame
