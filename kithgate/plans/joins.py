"""Joins that keep tasks balanced when the join keys are skewed."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from kithgate.plans.staging import Staged, broadcast_if_small, stage

# A join key is hot (a hub) if the product of its row counts on the two sides exceeds HUB_ROWS. Its salt buckets
# each produce far fewer rows, so that there are enough of them to spread evenly when hashed to tasks.
HUB_ROWS = 100_000
ROWS_PER_PIECE = 20_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and nothing
    downstream relies on its partitioning. Neither holds next to an aggregation on the same keys, as when rows
    are joined back to their own aggregate. Packing the keys into a struct gives the join its own
    shuffles. It also makes the join null-safe: null keys match each other.
    """
    join_key = f"struct({', '.join(keys)}) AS _key"
    return (
        left.selectExpr("*", join_key)
        .join(right.selectExpr("*", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def semi_join(
    rows: DataFrame,
    keys: Sequence[str],
    wanted: Staged,
    wanted_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose keys appear in `wanted`. Pass `wanted_keys` if its key columns are named differently.

    If `wanted` is small, it is broadcast to avoid a shuffle.
    """
    keys_df = wanted.frame.select(*(wanted_keys or keys)).toDF(*keys)
    if wanted.is_small:
        return rows.join(
            broadcast_if_small(keys_df, wanted.rows), list(keys), "left_semi"
        )
    return skew_join(rows, keys_df.distinct(), keys, "left_semi")


class FanOutJoin:
    """One side of a many-to-many join that salts hot keys to spread their matches across tasks.

    AQE detects skew from a join's input size, so it misses a key with moderate row counts on both sides but
    a huge product. Both sides of such a key are salted, and each pair of salt buckets is joined in its
    own task. Other keys use a regular join.

    `wide` holds the keys with enough rows on this side to cause significant fan-out, with their counts in `_rows`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        counts = rows.groupBy(*keys).agg(F.expr("count(1) AS _rows"))
        self.wide = stage(
            counts.where(f"_rows > {HUB_ROWS // 1000}"),
            widest="coalesce(max(_rows), 0)",
        )

    def join(
        self,
        other: DataFrame,
        regular_join: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Inner-join `other` with this side. `regular_join` optionally overrides the join for keys that are not hot.

        A stream cannot be counted in advance, so it uses the regular join for all keys.
        """
        regular_join = regular_join or (lambda df: df.join(self._rows, self._keys))
        return (
            regular_join(other)
            if other.isStreaming or not self.wide.rows
            else self._join_apart(other, regular_join)
        )

    def _join_apart(
        self, other: DataFrame, regular_join: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def salt_count_sql(count_col: str, other_count_col: str) -> str:
            return f"int(ceil({count_col} / greatest(sqrt({ROWS_PER_PIECE}), {ROWS_PER_PIECE} / {other_count_col})))"

        hot_keys = stage(
            other.groupBy(*self._keys)
            .agg(F.expr("count(1) AS _visitors"))
            .join(self.wide.hinted, self._keys, "left")
            .fillna(1, ["_rows"])
            .where(f"double(_rows) * _visitors > {HUB_ROWS}")
            .selectExpr(
                *self._keys,
                "monotonically_increasing_id() AS _hub",
                f"{salt_count_sql('_rows', '_visitors')} AS _across",
                f"{salt_count_sql('_visitors', '_rows')} AS _down",
            ),
            pieces="sum(bigint(_across) * _down)",
        )
        if not hot_keys.rows:
            return regular_join(other)

        def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
            hash_cols = ", ".join(
                f"`{field.name}`"
                for field in df.schema
                if isinstance(field.dataType, AtomicType)
            )
            return (
                df.join(hot_keys.hinted, self._keys)
                .withColumn(
                    salt_col,
                    F.expr(f"int(pmod(xxhash64({hash_cols or 0}), {salt_col}))"),
                )
                .withColumn(
                    other_salt_col,
                    F.expr(f"explode(sequence(0, {other_salt_col} - 1))"),
                )
                .repartition(
                    min(hot_keys.observed["pieces"], get_max_tasks(df)), *salted_keys
                )
            )

        # Use the staged surrogate id: Spark rewrites constant and floating-point keys, which loses the partitioning.
        salted_keys = ["_hub", "_across", "_down"]
        salted_rows = add_salt(self._rows, "_across", "_down").drop(*self._keys)
        hot_matches = add_salt(other, "_down", "_across").join(
            salted_rows.hint("shuffle_hash"), salted_keys
        )
        return regular_join(
            other.join(hot_keys.hinted, self._keys, "left_anti")
        ).unionByName(hot_matches.drop(*salted_keys))


class CachedFanOutJoin(FanOutJoin):
    """A `FanOutJoin` for iterative use. Its rows are shuffled and sorted on first use and cached until `close`.

    Each regular join then shuffles only the other side. AQE cannot split a join that relies on cached
    partitioning, so keys that are hot on either side alone are also joined separately.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        super().__init__(rows, keys)
        if self.wide.observed["widest"] > HUB_ROWS:
            rows = rows.join(
                self.wide.hinted.where(f"_rows > {HUB_ROWS}"), self._keys, "left_anti"
            )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._resident = (
            rows.repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )

    def join(
        self,
        other: DataFrame,
        regular_join: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Inner-join `other` with this side. `regular_join` optionally overrides the join with the cached rows."""
        cached_rows = self._resident.hint("merge")
        return self._join_apart(
            other, regular_join or (lambda df: df.join(cached_rows, self._keys))
        )

    def close(self) -> None:
        """Unpersist the cached rows."""
        self._resident.unpersist()


def get_max_tasks(df: DataFrame) -> int:
    """Return the number of tasks to use for work that is far larger than its input."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join points to intervals on `keys` where `start_col < point_col < end_col`; all three are bigint columns.

    Each interval is binned on a grid whose cell size is close to its length, and each point probes one cell
    per grid used by its key. The cost for a key with many short intervals and many points is therefore roughly
    proportional to its matches, not to the cross product. Cells with very many matches are spread across tasks.
    """
    length_sql = f"greatest(double({end_col}) - double({start_col}), 1)"
    with_grid = intervals.where(f"{start_col} < {end_col}").selectExpr(
        "*", f"least(int(log2({length_sql})), 63) AS _grid"
    )
    grids = with_grid.groupBy(*keys).agg(F.expr("collect_set(_grid) AS _grids"))
    binned_intervals = with_grid.selectExpr(
        "*",
        f"explode(sequence(shiftright({start_col}, _grid), shiftright({end_col}, _grid))) AS _cell",
    )
    binned_points = (
        skew_join(points, grids, keys)
        .selectExpr("* EXCEPT (_grids)", "explode(_grids) AS _grid")
        .selectExpr("*", f"shiftright({point_col}, _grid) AS _cell")
    )
    candidates = FanOutJoin(binned_intervals, [*keys, "_grid", "_cell"]).join(
        binned_points
    )
    return candidates.where(
        f"{start_col} < {point_col} AND {point_col} < {end_col}"
    ).drop("_grid", "_cell")
