"""Skew-safe ordered window aggregates over groups of any size.

A regular window sorts each group in one task, which is fine for all but hot groups. Those are separated and
range-partitioned into slices. The window is evaluated per slice, and results for a group that spans several
slices are combined with the aggregates carried over from its earlier slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.plans.staging import (
    Staged,
    broadcast_if_small,
    small_rows,
    stage,
    stage_as_table,
)


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of a SQL expression, with templates for its window, per-slice and merge steps."""

    value: str
    over_rows: str
    of_slice: str
    combined: str


def total(value: str) -> WindowAggregate:
    """Build an aggregate for the sum of `value`."""
    return WindowAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({carried} + {own}, {carried}, {own})",
    )


def min_aggregate(value: str) -> WindowAggregate:
    """Build an aggregate for the minimum of `value`."""
    return WindowAggregate(
        value, "min({value})", "min({value})", "least({carried}, {own})"
    )


def latest(value: str) -> WindowAggregate:
    """Build an aggregate for the last non-null `value`."""
    return WindowAggregate(
        value,
        "last({value}, true)",
        "max_by({value}, struct({order})) FILTER (WHERE ({value}) IS NOT NULL)",
        "coalesce({own}, {carried})",
    )


def with_preceding_aggregates(
    rows: Staged, keys: Sequence[str], order: Sequence[str], **aggs: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same group; null if there are none.

    `keys` and `order` are column names, and `order` must uniquely identify each row within a group.
    """
    window_exprs = _build_window_exprs(keys, order, aggs)
    if rows.is_small:
        return rows.frame.selectExpr("*", *window_exprs)
    if not keys:
        return _in_slices(rows.frame, keys, order, aggs)

    # Count per hash bucket to minimize the shuffle. Buckets average well below the threshold, so none is hot by chance.
    threshold = small_rows(rows.frame.sparkSession)
    num_buckets = 1 + 8 * rows.rows // (threshold + 1)
    bucketed = rows.frame.selectExpr(
        "*", f"pmod(xxhash64({', '.join(keys)}), {num_buckets}) AS _bucket"
    )
    hot_buckets = stage(
        bucketed.groupBy("_bucket").count().where(f"count > {threshold}")
    )
    if not hot_buckets.rows:
        return rows.frame.selectExpr("*", *window_exprs)
    regular_rows, hot_rows = (
        bucketed.join(hot_buckets.hinted, "_bucket", how).drop("_bucket")
        for how in ("left_anti", "left_semi")
    )
    return regular_rows.selectExpr("*", *window_exprs).union(
        _in_slices(hot_rows, keys, order, aggs)
    )


def with_row_number(
    rows: Staged, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group. If `keys` is empty, all rows form one group."""
    return with_preceding_aggregates(
        rows, keys, order, **{name: total("1")}
    ).withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))


def max_value_subquery(table: DataFrame, value: str = "id") -> Column:
    """Return a scalar subquery for the maximum `value` in a table (0 if empty), for use as an offset for new ids."""
    return table.selectExpr(f"coalesce(max({value}), 0)").scalar()


def _in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, WindowAggregate],
) -> DataFrame:
    # Materialize so that the windows and the carry-over use the same slice boundaries.
    sliced = stage_as_table(
        rows.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        ),
        slices="coalesce(max(_slice), 0) + 1",
    )
    num_slices = sliced.observed["slices"]
    grouped = sliced.frame.selectExpr(
        "*", f"struct({', '.join(keys) or '0'}) AS _group"
    )
    merge_exprs = [
        f"{agg.combined.format(carried=f'_carried_{name}', own=name)} AS {name}"
        for name, agg in aggs.items()
    ]
    return (
        grouped.repartitionById(num_slices, "_slice")
        .selectExpr("*", *_build_window_exprs(["_slice", *keys], order, aggs))
        .join(
            _compute_slice_carry(grouped, order, aggs, num_slices),
            ["_slice", "_group"],
            "left",
        )
        .selectExpr(*rows.columns, *merge_exprs)
    )


def _compute_slice_carry(
    grouped: DataFrame,
    order: Sequence[str],
    aggs: dict[str, WindowAggregate],
    num_slices: int,
) -> DataFrame:
    """Compute the aggregates carried into each slice. Only a slice's first group can have rows in earlier slices."""
    first_groups = (
        grouped.groupBy("_slice").agg(F.expr("min(_group) AS _group")).drop("_slice")
    )
    partial_aggs = [
        F.expr(
            f"{agg.of_slice.format(value=agg.value, order=', '.join(order))} AS _own_{name}"
        )
        for name, agg in aggs.items()
    ]
    carry_aggs = {
        f"_carried_{name}": replace(agg, value=f"_own_{name}")
        for name, agg in aggs.items()
    }
    carry_over = (
        grouped.join(
            broadcast_if_small(first_groups, num_slices), "_group", "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(*partial_aggs)
        .selectExpr(
            "_slice", "_group", *_build_window_exprs(["_group"], ["_slice"], carry_aggs)
        )
    )
    return broadcast_if_small(carry_over, 2 * num_slices)


def _build_window_exprs(
    keys: Sequence[str], order: Sequence[str], aggs: dict[str, WindowAggregate]
) -> list[str]:
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window_spec = f"{partition_by} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return [
        f"{agg.over_rows.format(value=agg.value)} OVER ({window_spec}) AS {name}"
        for name, agg in aggs.items()
    ]
