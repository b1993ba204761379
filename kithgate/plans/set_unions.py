"""Counts and sums over unions of large, overlapping sets, without materializing each owner's elements.

Each set is encoded as a bitmap, and owners of the same sets share one bitmap union. Sums use a bit-sliced index
(O'Neil and Quass, 1997): one bitmap per bit of an amount, whose intersection with a union is counted and weighted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions import bitmaps
from kithgate.plans.joins import skew_join, get_max_tasks
from kithgate.plans.ordering import with_row_number
from kithgate.plans.staging import stage, stage_as_table

# Approximate number of unions per salt value when a bucket's unions are joined to its bit slices.
UNIONS_PER_PIECE = 250


class SetUnions:
    """The union of each owner's sets, stored as bitmaps.

    `owner_sets` maps the `owner_keys` columns to each `set_id`, and `set_elements` maps each `set_id` to its elements
    in `element_col`. Both may contain duplicates, but no nulls. Owners with an empty union are omitted from the
    aggregated results.
    """

    def __init__(
        self,
        owner_sets: DataFrame,
        owner_keys: Sequence[str],
        set_elements: DataFrame,
        element_col: str,
    ):
        self._holder = list(owner_keys)
        self._element = element_col
        set_elements = stage_as_table(set_elements.select("set_id", element_col)).frame
        # Assign adjacent bit positions to elements of the same set, so that it spans few buckets.
        min_hashes = stage(
            set_elements.groupBy(element_col).agg(
                F.expr("min(xxhash64(set_id)) AS _first")
            )
        )
        self._seats = stage_as_table(
            with_row_number(min_hashes, [], ["_first", element_col], "_seat").drop(
                "_first"
            )
        ).frame
        set_bitmaps = bitmaps.build_bitmaps(
            set_elements.join(self._seats, element_col), ["set_id"], "_seat"
        )

        owners = owner_sets.groupBy(*owner_keys).agg(
            F.expr("sort_array(collect_set(set_id)) AS _sets")
        )
        owners = stage_as_table(
            owners.selectExpr("*", "sha2(to_json(_sets), 256) AS _mix")
        ).frame
        union_inputs = (
            owners.select("_mix", "_sets")
            .distinct()
            .selectExpr("_mix", "explode(_sets) AS set_id")
        )
        repartitioned = union_inputs.repartition(get_max_tasks(owner_sets), "_mix")
        self._mixes = owners.drop("_sets")
        self._unions = stage_as_table(
            bitmaps.union(repartitioned.join(set_bitmaps, "set_id"), ["_mix"])
        ).frame

    def lacking(self, pairs: DataFrame) -> DataFrame:
        """Return the rows of `pairs` whose element is not in their owner's union."""
        indexed_pairs = pairs.join(self._mixes, self._holder, "left").join(
            self._seats, self._element, "left"
        )
        unions = self._unions.withColumnRenamed("_mix", "_union")
        is_member = F.expr("_mix = _union") & bitmaps.contains("_seat")
        return indexed_pairs.join(unions, is_member, "left_anti").select(*pairs.columns)

    def sizes(self, name: str) -> DataFrame:
        """Return the number of elements in each owner's union."""
        return self._per_holder(
            self._unions.groupBy("_mix").agg(
                F.expr(f"sum(bitmap_count(bitmap)) AS {name}")
            )
        )

    def sums(self, amounts: DataFrame, names: Sequence[str]) -> DataFrame:
        """Sum the bigint columns in `names` over each owner's union, as exact decimals.

        `amounts` must have at most one row per element. Null and missing amounts count as 0.
        """
        bit_slices = bitmaps.build_bit_sliced_index(
            amounts.join(self._seats, self._element), names, "_seat"
        )
        salt_counts = self._unions.groupBy("bucket").agg(
            F.expr(f"int(ceil(count(1) / {UNIONS_PER_PIECE})) AS _piece")
        )

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            salted = skew_join(df, salt_counts, ["bucket"]).withColumn(
                "_piece", F.expr(salt_sql)
            )
            return salted.repartition(get_max_tasks(df), "bucket", "_piece")

        unions = add_salt(self._unions, "int(pmod(xxhash64(_mix), _piece))")
        bit_slices = add_salt(
            bit_slices.withColumnRenamed("bitmap", "_slice"),
            "explode(sequence(0, _piece - 1))",
        )
        # Include the salt in the grouping keys, so that intersections are counted in the join task without a shuffle.
        intersections = (
            unions.join(bit_slices.hint("shuffle_hash"), ["bucket", "_piece"], "left")
            .selectExpr(
                "* EXCEPT (bitmap, _slice)", "explode(array(bitmap, _slice)) AS bitmap"
            )
            .groupBy("bucket", "_piece", "_mix", "amount", "worth")
            .agg(
                F.expr(
                    "CAST(worth AS decimal(38, 0)) * bitmap_count(bitmap_and_agg(bitmap)) AS _part"
                )
            )
        )
        totals = (
            F.expr(f"sum(if(amount = '{name}', _part, 0)) AS {name}") for name in names
        )
        return self._per_holder(intersections.groupBy("_mix").agg(*totals))

    def _per_holder(self, union_aggregates: DataFrame) -> DataFrame:
        return skew_join(self._mixes, union_aggregates, ["_mix"]).drop("_mix")
