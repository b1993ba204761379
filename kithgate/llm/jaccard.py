"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest `doc_id`.
2. Prefix filtering selects each document's rare shingles. A shingle's anchor is the smallest `doc_id` with it in its
   prefix. Matching documents always share an anchor, and their sizes fall in the same or adjacent size bands.
3. Documents are blocked by anchor and band. Blocks are split into slices of bounded weight, and a tile is one slice
   or a pair of slices. In multi-slice blocks, short signatures prefilter the tiles each document is sent to.
4. Within a tile, bitmap signatures bound each overlap, and remaining pairs are verified by sorted-array intersection.
"""

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kithgate.llm.frames import bisect_right_column, deduplicate_by_key, sanitize_text
from kithgate.llm.jaccard_screen import (
    PLACEMENT_SCHEMA,
    SLICES_PER_GROUP,
    find_candidate_slices,
    compute_short_signature,
)
from kithgate.llm.jaccard_tiles import Tile
from kithgate.llm.shingles import ShingledCorpus
from kithgate.plans.components import connected_components
from kithgate.plans.joins import semi_join, skew_join, get_max_tasks, union_all
from kithgate.plans.staging import Staged, broadcast_if_small, stage_as_table

# Target shingles per slice. Each set counts as at least `MIN_WEIGHT`, which also bounds the documents per slice.
TARGET_SLICE_WEIGHT = 500_000
MIN_WEIGHT = 250


class JaccardJoin:
    """Similarity self-join of `docs`, which must have an integer `doc_id` and a `text` column.

    A document's shingle set holds its distinct sequences of `width` words, or its whole word sequence if shorter. Two
    documents match if their Jaccard similarity is greater than or equal to `threshold`. Shingles are compared
    by 64-bit hashes. Texts are never truncated, and candidates are never capped or sampled.

    A text that is null or has no words has an empty set and no matches. Rows with a null id are dropped, duplicate
    ids are deduplicated, and other columns are ignored. Empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        slice_weight: int = TARGET_SLICE_WEIGHT,
    ):
        if width < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold from 0.001 to 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._slice_weight = slice_weight
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        corpus = ShingledCorpus(deduplicate_by_key(texts, "doc_id"), width)
        self._classes = stage_as_table(_classes(corpus.profiles)).frame
        representatives = self._classes.where("doc_id = class_id AND n_shingles > 0")
        prefixes = stage_as_table(
            corpus.rare_prefixes(representatives, self._threshold)
        ).frame
        self._members = self._in_slices(_blocks(prefixes, self._threshold))
        candidates = self._members.frame.select("doc_id").distinct()
        self._sets = stage_as_table(
            corpus.sets_of(broadcast_if_small(candidates, self._members.rows))
        ).frame

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `class_id`, the smallest id with the same non-empty set."""
        return self._classes

    def pairs(self) -> DataFrame:
        """Return all matching class pairs (`doc_id` < `other_id`) with `intersection_size` and `union_size`."""
        threshold = self._threshold
        tiles = self._tiles(self._members.frame, "sequence(0, slices - 1)")
        schema = "doc_id long, other_id long, intersection_size long, union_size long"
        return tiles.applyInArrow(
            lambda rows: Tile(rows, threshold).links(), schema
        ).distinct()

    def components(self) -> DataFrame:
        """Return the classes with each document's `component_id`, the smallest `doc_id` in its connected component.

        Unlike `pairs`, this scales linearly on large near-duplicate clusters because it skips already connected pairs.
        """
        members = self._members
        labelled = stage_as_table(self._merge(members.frame, "array(slice)")).frame
        merges = [labelled]
        if members.observed["crowded"]:
            multi_slice_blocks = (
                members.frame.where("slices > 1").select("block").distinct()
            )
            merges += self._merge_across_slices(
                skew_join(labelled, multi_slice_blocks, ["block"], "left_semi")
            )
        nodes = connected_components(
            union_all(merges).selectExpr("old_label AS source_id", "label AS target_id")
        )
        min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
        component_ids = skew_join(nodes, min_ids, ["component"]).selectExpr(
            "node AS class_id", "smallest"
        )
        return self._classes.join(
            broadcast_if_small(component_ids, members.rows), "class_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(smallest, class_id) AS component_id",
            "class_id",
        )

    def _merge_across_slices(self, labelled: DataFrame) -> list[DataFrame]:
        """Return the additional label merges for multi-slice blocks, given the labels computed within each slice.

        Label representatives (`doc_id = label`) are merged hierarchically, in fewer slices each round. After that,
        only the outliers (documents outside a block's largest component) need comparing with the whole block.
        """
        merges = []
        remaining_count = self._members.observed["crowded"]
        while remaining_count:
            representatives = self._in_slices(labelled.where("doc_id = label"))
            if 2 * representatives.rows > remaining_count:
                break
            merges.append(
                stage_as_table(self._merge(representatives.frame, "array(slice)")).frame
            )
            label_mapping = merges[-1].selectExpr(
                "block", "old_label AS label", "label AS winner"
            )
            relabelled = skew_join(labelled, label_mapping, ["block", "label"], "left")
            labelled = relabelled.selectExpr(
                "block", "doc_id", "n_shingles", "coalesce(winner, label) AS label"
            )
            remaining_count = (
                representatives.rows if representatives.observed["crowded"] else 0
            )

        labelled = stage_as_table(labelled).frame
        component_sizes = labelled.groupBy("block", "label").agg(
            F.expr(f"{self._slices_needed()} AS share")
        )
        cores = stage_as_table(
            component_sizes.groupBy("block")
            .agg(
                F.expr("max_by(label, struct(share, label)) AS core"),
                F.expr("int(ceil(max(share))) AS core_slices"),
                F.expr("int(ceil(sum(share) - max(share))) AS stray_slices"),
            )
            .where("stray_slices > 0")
        )
        if (
            cores.rows
            and (
                placements := self._screened(labelled.join(cores.hinted, "block"))
            ).rows
        ):
            merges.append(self._merge(placements.frame, "array(wanted)"))
        return merges

    def _screened(self, unresolved: DataFrame) -> Staged:
        """Hash-partition each block into slices and return one row per document and candidate slice (`wanted`).

        Outliers are screened against all documents, and the core (the largest component) only against outliers.
        """
        threshold = self._threshold

        @F.arrow_udf("array<long>")
        def signature_udf(sets: pa.Array) -> pa.Array:
            signatures = [
                compute_short_signature(np.frombuffer(packed, np.uint64), threshold)
                for packed in sets.to_pylist()
            ]
            return pa.array(signatures, pa.list_(pa.int64()))

        sets = semi_join(self._sets, ["doc_id"], Staged(unresolved, self._members.rows))
        signatures = stage_as_table(
            sets.select("doc_id", signature_udf("shingles").alias("signature"))
        ).frame
        group_counts = [
            f"int(ceil({part}_slices / {SLICES_PER_GROUP})) AS {part}_sheets"
            for part in ("stray", "core")
        ]
        core_slice = (
            f"stray_sheets * {SLICES_PER_GROUP} + pmod(xxhash64(doc_id), core_slices)"
        )
        partition_keys = ["block", "low_sheet", "high_sheet"]
        return stage_as_table(
            unresolved.join(signatures, "doc_id")
            .selectExpr("*", *group_counts)
            .selectExpr(
                "*",
                f"int(if(label = core, {core_slice}, pmod(xxhash64(doc_id), stray_slices))) AS slice",
            )
            .selectExpr("*", f"slice DIV {SLICES_PER_GROUP} AS sheet")
            .selectExpr(
                "*",
                "explode(sequence(0, stray_sheets - 1 + if(label = core, 0, core_sheets))) AS other",
            )
            .selectExpr(
                "*",
                "least(sheet, other) AS low_sheet",
                "greatest(sheet, other) AS high_sheet",
            )
            .select(
                *partition_keys, "doc_id", "n_shingles", "label", "slice", "signature"
            )
            # This stage is compute-heavy but its input is small, so AQE would otherwise coalesce it into a few tasks.
            .repartition(get_max_tasks(unresolved), *partition_keys)
            .groupBy(*partition_keys)
            .applyInArrow(
                lambda rows: find_candidate_slices(rows, threshold), PLACEMENT_SCHEMA
            )
        )

    def _in_slices(self, members: DataFrame) -> Staged:
        """Drop singleton blocks and assign each member a `slice`, its block's `slices` count and its id as `label`."""
        blocks = members.groupBy("block").agg(
            F.count("*").alias("members"),
            F.expr(f"int(ceil({self._slices_needed()})) AS slices"),
        )
        sliced = skew_join(members, blocks.where("members > 1"), ["block"]).selectExpr(
            "block",
            "doc_id",
            "doc_id AS label",
            "slices",
            "int(pmod(xxhash64(doc_id, slices), slices)) AS slice",
        )
        return stage_as_table(sliced, crowded="count_if(slices > 1)")

    def _slices_needed(self) -> str:
        return f"sum(least(greatest(n_shingles, {MIN_WEIGHT}), {self._slice_weight})) / {self._slice_weight}"

    def _tiles(self, members: DataFrame, partners: str) -> GroupedData:
        """Group members and their sets by tile, pairing each member's slice with each in the SQL array `partners`."""
        placements = members.selectExpr(
            "block", "doc_id", "label", "slice", f"explode({partners}) AS partner"
        )
        return (
            placements.selectExpr(
                "*",
                "least(slice, partner) AS low_slice",
                "greatest(slice, partner) AS high_slice",
            )
            .join(self._sets, "doc_id")
            .groupBy("block", "low_slice", "high_slice")
        )

    def _merge(self, members: DataFrame, partners: str) -> DataFrame:
        threshold = self._threshold
        schema = "block long, doc_id long, n_shingles long, old_label long, label long"
        return self._tiles(members, partners).applyInArrow(
            lambda rows: Tile(rows, threshold).merged_labels(), schema
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each near-duplicate cluster, preserving all columns.

    Documents without words match nothing and are kept. Null ids are dropped, and duplicate ids are deduplicated.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    components = JaccardJoin(docs, width, threshold).components()
    duplicates = stage_as_table(
        components.where("doc_id != component_id").select("doc_id")
    ).hinted
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _classes(profiles: DataFrame) -> DataFrame:
    by_digest = profiles.where("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")
    return skew_join(profiles, duplicates, ["digest"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS class_id"
    )


def _blocks(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each document to a block per anchor in its own band, and in the next if the anchor has members there."""
    band = bisect_right_column(_size_band_boundaries(threshold), F.col("n_shingles"))
    tokens = prefixes.select("doc_id", "n_shingles", F.explode("prefix").alias("token"))
    anchors = tokens.groupBy("token").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("holders")
    )
    anchored = skew_join(tokens, anchors.where("holders > 1"), ["token"]).select(
        "anchor", "doc_id", "n_shingles"
    )
    banded = stage_as_table(anchored.distinct().withColumn("band", band)).frame
    replicated = banded.selectExpr(
        "* EXCEPT (band)", "explode(array(band, band + 1)) AS band"
    )
    members = skew_join(
        replicated,
        banded.select("anchor", "band").distinct(),
        ["anchor", "band"],
        "left_semi",
    )
    return members.selectExpr("xxhash64(anchor, band) AS block", "doc_id", "n_shingles")


def _size_band_boundaries(threshold: Fraction) -> list[int]:
    """Return the lower bound of each size band, spaced so that matching sets fall in the same or adjacent bands."""
    bounds = [1]
    while bounds[-1] < 1 << 31:
        bounds.append(floor(bounds[-1] / min(threshold, Fraction(9, 10))) + 1)
    return bounds
