"""Distributed prefix sums in hash order over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgate.llm.frames import get_shuffle_partitions
from kithgate.plans.staging import stage_as_table


class PrefixSums:
    """Computes per-group prefix sums of a column, ordered by the 64-bit hash column `key`.

    Hashes are uniform, so equal-width ranges partition every group evenly without sampling, and a retried task
    sees the same rows. Per-range sums are accumulated into offsets, then each range is sorted independently and
    its running total is added to its offset. No window partition holds more than one range of a group.
    """

    def __init__(self, rows: DataFrame, groups: Sequence[str], value: str):
        range_id_sql = f"shiftright((shiftright(key, 33) + {1 << 30}) * {get_shuffle_partitions(rows)}, 31)"
        self._columns = rows.columns
        self._value = value
        self._rows = rows.selectExpr(
            "*", f"struct({', '.join(groups)}) AS _group", f"{range_id_sql} AS _range"
        )
        self._sums = stage_as_table(
            self._rows.groupBy("_group", "_range").agg(F.expr(f"sum({value}) AS _sum"))
        ).frame

    def totals(self, output_col: str) -> DataFrame:
        """Return the total for each group."""
        return (
            self._sums.groupBy("_group")
            .agg(F.sum("_sum").alias(output_col))
            .select("_group.*", output_col)
        )

    def before_each_row(self, output_col: str, tiebreaker: str) -> DataFrame:
        """Add each row's exclusive prefix sum within its group. Rows with equal keys are ordered by `tiebreaker`."""
        range_window = (
            Window.partitionBy("_group")
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        row_window = (
            Window.partitionBy("_group", "_range")
            .orderBy("key", tiebreaker)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = self._sums.select(
            "_group",
            "_range",
            F.zeroifnull(F.sum("_sum").over(range_window)).alias("_carried"),
        )
        prefix_sum = F.col("_carried") + F.zeroifnull(
            F.sum(F.expr(self._value)).over(row_window)
        )
        return self._rows.join(offsets, ["_group", "_range"]).select(
            *self._columns, prefix_sum.alias(output_col)
        )
