"""Batch pagination over multiple sorted result sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgate.plans.joins import skew_join
from kithgate.plans.ordering import with_row_number
from kithgate.plans.staging import broadcast_if_small, stage

# Requests are joined to rows in blocks of this many positions, so a page never scans its whole result set.
BLOCK_ROWS = 256

# Up to this rank, Spark applies a per-group top-N limit in each task before the shuffle.
SHALLOW_PAGE_ROWS = 1_000


def paginate(
    rows: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return each request's page of the group identified by `keys`, with `position` and the group's `total`.

    A `page` that is null or below 1 selects the first page. A `page_size` that is null or below 1 selects the
    whole group. Each group is sorted once, however many requests share it. If only a group's early pages are
    requested, only the top rows of each task are shuffled.
    """
    staged = stage(rows)
    totals = staged.frame.groupBy(*keys).agg(F.expr("count(1) AS total"))
    page_bounds = stage(
        skew_join(requests, totals, keys)
        .selectExpr(
            "*",
            "if(page_size >= 1, (greatest(page, 1) - 1L) * page_size, 0) AS _skipped",
        )
        .selectExpr(
            "*",
            "if(page_size >= 1, least(_skipped + page_size, total), total) AS _last",
        )
        .where("_skipped < _last"),
        shallow=f"coalesce(max(if(_last <= {SHALLOW_PAGE_ROWS}, _last, NULL)), 0)",
        deep=f"count_if(_last > {SHALLOW_PAGE_ROWS})",
    )
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if descending else F.asc, order)
    )

    def get_top_rows(df: DataFrame) -> DataFrame:
        ranked = df.withColumn("_rank", F.row_number().over(window)).where(
            f"_rank <= {page_bounds.observed['shallow']}"
        )
        return ranked.selectExpr("* EXCEPT (_rank)", "bigint(_rank) AS position")

    if page_bounds.observed["deep"]:
        deep_keys = (
            page_bounds.frame.where(f"_last > {SHALLOW_PAGE_ROWS}")
            .select(*keys, "total")
            .distinct()
        )
        deep_keys = broadcast_if_small(deep_keys, page_bounds.observed["deep"])
        deep_rows = with_row_number(
            staged.restage(skew_join(staged.frame, deep_keys, keys)),
            keys,
            order,
            "position",
        )
        if descending:
            deep_rows = deep_rows.withColumn("position", F.expr("total - position + 1"))
        numbered = get_top_rows(
            skew_join(staged.frame, deep_keys, keys, "left_anti")
        ).unionByName(deep_rows.drop("total"))
    else:
        numbered = get_top_rows(staged.frame)
    blocks_sql = f"explode(sequence((_skipped + 1) DIV {BLOCK_ROWS}, _last DIV {BLOCK_ROWS})) AS _block"
    page_blocks = page_bounds.frame.selectExpr("*", blocks_sql)
    return (
        skew_join(
            page_blocks,
            numbered.selectExpr("*", f"position DIV {BLOCK_ROWS} AS _block"),
            [*keys, "_block"],
        )
        .where("position > _skipped AND position <= _last")
        .drop("_skipped", "_last", "_block")
    )
