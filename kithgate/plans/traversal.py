"""Graph traversal to arbitrary depth. Arcs (directed edges) are DataFrames of `source_id` and `target_id`.

Spark's recursive CTEs cannot deduplicate against visited rows, so they never terminate on a cycle. These
loops expand only the previous pass's frontier (semi-naive evaluation) and stop when it is empty.
"""

from collections.abc import Callable, Sequence
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.plans import joins
from kithgate.plans.joins import (
    FanOutJoin,
    CachedFanOutJoin,
    semi_join,
    get_max_tasks,
    union_all,
)
from kithgate.plans.staging import (
    Staged,
    broadcast_if_small,
    new_scratch_path,
    stage,
    stage_as_table,
    staging_tables,
)
from kithgate.sources.buckets import BucketSpec

# With broadcast arcs, checkpointing dominates the cost of a pass, so each pass takes several hops. With shuffled
# arcs, data volume dominates, and one hop per pass avoids re-expanding visited nodes.
HOPS_PER_SMALL_PASS = 7

# A multi-hop pass keeps each origin in one task and follows at most this many arcs per origin and hop. Larger
# expansions are deferred, then processed one hop at a time, partitioned by origin and node.
ARCS_PER_ORIGIN = 100_000

# Above this count, a loop's small checkpoints are compacted so that very deep traversals do not slow down.
MAX_SMALL_PARTS = 12

# A sketch keeps the 2**10 lowest hashes. Smaller sets are counted exactly, larger with a standard error of 3%.
SKETCH_BITS = 10

# Above this many sketches, filtering to those that a pass can change is cheaper than merging them all.
SMALL_SKETCH_COUNT = 50_000


def propagate(
    seeds: DataFrame,
    arcs: Staged,
    step_expr: str,
    origin_cols: Sequence[str] = (),
    lanes: Sequence[str] = (),
    settled: Staged | None = None,
    is_level: bool = False,
) -> DataFrame:
    """Propagate values along arcs until the minimum value at every node converges.

    `seeds` has `node`, `value` and the key columns. `origin_cols` identify independent traversals of the same arcs.
    `lanes` do too, but are also columns of `arcs` and so split it into subgraphs. `step_expr` is the SQL for
    the value after one more hop, in terms of `value`, `target_id` and the keys; a null result skips the arc.
    `settled` lists keys and nodes that need no value, and whose arcs lead only to seeds or other settled nodes.

    Returns the minimum value per key and node, possibly with higher values from earlier passes. If `step_expr`
    increases with each hop and all seeds start at the same level, there is exactly one row per key and node. Set
    `is_level` only if more hops never give a lower value; large traversals can then skip reading earlier values.
    """
    keys = [*origin_cols, *lanes]
    join_keys = [*lanes, "node"]
    keyed_arcs = arcs.frame.selectExpr(*lanes, "source_id AS node", "target_id")
    initial_df = seeds.selectExpr(*keys, "node", "value", "true AS is_new")
    node_keys = [*keys, "node"]
    # Every pass reads the settled keys, so stage them to avoid recomputation.
    settled_keys = settled and settled.restage(settled.frame.select(*node_keys))
    state = _TraversalState(
        settled=settled_keys, first_wins=is_level and not arcs.is_small
    )

    def run_to_convergence(expand: Callable[[Staged], DataFrame]) -> DataFrame:
        state.add(
            stage(state.not_beating(initial_df, node_keys), unexpanded="count(1)")
        )
        while frontier_size := state.newest.observed["unexpanded"]:
            reached = expand(Staged(state.newest.frame.where("is_new"), frontier_size))
            state.add(
                stage(
                    state.not_beating(reached, node_keys), unexpanded="count_if(is_new)"
                )
            )
        return state.so_far.frame.drop("is_new")

    def aggregate_hop(joined: DataFrame) -> DataFrame:
        neighbors = joined.selectExpr(
            *keys, "target_id AS node", f"{step_expr} AS value"
        ).where("value IS NOT NULL")
        return neighbors.groupBy(*keys, "node").agg(
            F.expr("min(value) AS value"), F.expr("true AS is_new")
        )

    def traverse_large_graph(cached_join: CachedFanOutJoin) -> DataFrame:
        def join_frontier_arcs(df: DataFrame) -> DataFrame:
            return df.join(semi_join(keyed_arcs, join_keys, state.newest), join_keys)

        updates = state.not_beating(initial_df, node_keys)
        while True:
            flagged = stage(
                updates.join(cached_join.wide.hinted, join_keys, "left"),
                at_wide="count(_rows)",
            )
            frontier = Staged(flagged.frame.select(*node_keys, "value"), flagged.rows)
            state.add(frontier)
            if not frontier.rows:
                return state.so_far.frame
            if not frontier.is_small:
                joined = cached_join.join(frontier.frame)
            elif flagged.observed["at_wide"] or frontier.rows > joins.HUB_ROWS:
                joined = cached_join.join(frontier.frame, join_frontier_arcs)
            else:
                joined = join_frontier_arcs(frontier.frame)
            updates = state.not_beating(
                aggregate_hop(joined), node_keys, are_many=not frontier.is_small
            )

    def expand_without_budget(frontier: Staged) -> DataFrame:
        df = frontier.frame
        tasks = min(frontier.rows, get_max_tasks(keyed_arcs))
        return _expand_hops(
            df.repartition(tasks, *origin_cols) if origin_cols else df,
            keyed_arcs,
            step_expr,
            keys,
            lanes,
        )

    def expand_within_budget(frontier: Staged) -> DataFrame:
        tasks = min(frontier.rows, get_max_tasks(keyed_arcs))
        with_degrees = frontier.frame.join(F.broadcast(degrees), join_keys)
        if (
            with_degrees.groupBy(*origin_cols)
            .agg(F.expr("sum(count) AS arcs"))
            .where(f"arcs > {ARCS_PER_ORIGIN}")
            .isEmpty()
        ):
            breadth_expr = f"double(sum(count) OVER (PARTITION BY {', '.join(origin_cols)})) AS _breadth"
            df = with_degrees.repartition(tasks, *origin_cols).selectExpr(
                "* EXCEPT (count)", breadth_expr
            )
            target_degrees = F.broadcast(degrees.toDF(*lanes, "target_id", "_onward"))
            return _expand_hops(
                df,
                keyed_arcs.join(target_degrees, [*lanes, "target_id"], "left"),
                step_expr,
                keys,
                lanes,
            )

        def repartition_and_join(df: DataFrame) -> DataFrame:
            return df.repartition(tasks, *keys, "node").join(
                F.broadcast(keyed_arcs), join_keys
            )

        return aggregate_hop(get_fan_out().join(frontier.frame, repartition_and_join))

    # Broadcasting sends the arcs through the driver on every pass, so it is limited to small graphs.
    if not arcs.is_small:
        with staging_tables(seeds.sparkSession), closing(
            CachedFanOutJoin(keyed_arcs, join_keys)
        ) as cached_join:
            return traverse_large_graph(cached_join)
    if not origin_cols or arcs.rows <= ARCS_PER_ORIGIN:
        return run_to_convergence(expand_without_budget)
    # Deferred expansions lag behind and may later find lower values, so take the minimum at the end.
    degrees = stage(keyed_arcs.groupBy(*join_keys).count()).frame
    get_fan_out = cache(lambda: FanOutJoin(keyed_arcs, join_keys))
    return (
        run_to_convergence(expand_within_budget)
        .groupBy(*keys, "node")
        .agg(F.expr("min(value) AS value"))
    )


def find_upstream_nodes(targets: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each target `node` and every node with a path to one, using a single traversal for all targets."""
    reversed_arcs = stage_as_table(
        arcs.selectExpr("target_id AS source_id", "source_id AS target_id")
    )
    seeds = targets.selectExpr("node", "0 AS value").distinct()
    return propagate(seeds, reversed_arcs, "value", is_level=True).select("node")


def compute_min_hops(
    first_hops: DataFrame,
    arcs: Staged,
    origin_cols: Sequence[str],
    lanes: Sequence[str] = (),
) -> DataFrame:
    """Return every reachable `node` per origin with its minimum `depth`, including the first hops at depth 1."""
    seeds = first_hops.selectExpr("*", "1 AS value")
    return propagate(
        seeds, arcs, "value + 1", origin_cols, lanes, is_level=True
    ).withColumnRenamed("value", "depth")


def find_shortest_paths(
    initial_paths: DataFrame, arcs: Staged, origin_cols: Sequence[str]
) -> DataFrame:
    """Extend equal-length `path` arrays into shortest paths to every reachable `node`, breaking ties by lowest ids."""
    seeds = initial_paths.selectExpr(
        "*",
        "element_at(path, -1) AS node",
        "struct(size(path) - 1 AS depth, path) AS value",
    )
    step_expr = (
        "struct(value.depth + 1 AS depth, array_append(value.path, target_id) AS path)"
    )
    return propagate(seeds, arcs, step_expr, origin_cols, is_level=True).select(
        *origin_cols, "node", "value.*"
    )


def reach_estimates(first_hops: DataFrame, arcs: Staged) -> DataFrame:
    """Estimate the number of reachable nodes, first hops included, for each `node` that has a first hop.

    Each node keeps a sketch and merges in those of its successors in `arcs` (Cohen, 1997), so the state
    is a few sketches per node regardless of set size. Unlike a HyperLogLog, a theta sketch's estimate increases
    monotonically with its content, so it identifies the nodes that have updates to propagate.
    """
    estimate_exprs = ("*", "theta_sketch_estimate(sketch) AS estimate")
    merge_aggs = [
        F.expr(f"theta_union_agg(sketch, {SKETCH_BITS}) AS sketch"),
        F.expr("max(estimate) AS previous"),
    ]
    initial_sketches = (
        first_hops.groupBy(F.expr("source_id AS node"))
        .agg(F.expr(f"theta_sketch_agg(target_id, {SKETCH_BITS}) AS untrimmed"))
        .selectExpr(
            "node", f"theta_union(untrimmed, untrimmed, {SKETCH_BITS}) AS sketch"
        )
    )
    state = _TraversalState(stage(initial_sketches.selectExpr(*estimate_exprs)))
    while state.newest.rows:
        active_arcs, sketches = arcs, state.so_far.frame
        if not arcs.is_small or state.so_far.rows > SMALL_SKETCH_COUNT:
            active_arcs = stage(
                semi_join(arcs.frame, ["target_id"], state.newest, ["node"])
            )
            sketches = semi_join(sketches, ["node"], active_arcs, ["source_id"])
        updates = state.newest.frame.join(
            active_arcs.hinted, F.expr("node = target_id")
        )
        merged = (
            union_all([sketches, updates.selectExpr("source_id AS node", "sketch")])
            .groupBy("node")
            .agg(*merge_aggs)
        )
        state.add(
            stage(
                merged.selectExpr(*estimate_exprs)
                .where("estimate > previous")
                .drop("previous")
            )
        )
    return state.so_far.frame.groupBy("node").agg(F.expr("max(estimate) AS estimate"))


class _TraversalState:
    """Accumulated traversal results, staged per pass to avoid rewriting earlier ones.

    `settled` keys are never updated. If `first_wins` is set, neither are keys that have already been visited.
    """

    def __init__(
        self, *parts: Staged, settled: Staged | None = None, first_wins: bool = False
    ):
        self._parts = list(parts)
        self._settled = [settled] if settled else []
        self._ignored = ["is_new", "value"] if first_wins else ["is_new"]
        self._loose = [*self._settled, *parts]
        self._bucketed: list[Staged] = []

    @property
    def newest(self) -> Staged:
        return self._parts[-1]

    @property
    def so_far(self) -> Staged:
        return _union_staged(self._parts)

    def add(self, part: Staged) -> None:
        small_dfs = [existing.frame for existing in self._parts if existing.is_small]
        if len(small_dfs) > MAX_SMALL_PARTS:
            self._parts = [
                existing for existing in self._parts if not existing.is_small
            ]
            self._parts.append(stage(union_all(small_dfs).hint("rebalance")))
        self._parts.append(part)
        self._loose.append(part)

    def not_beating(
        self, reached: DataFrame, keys: list[str], are_many: bool = False
    ) -> DataFrame:
        """Return the rows of `reached` whose key is unvisited, or was visited only with a higher `value`.

        To avoid shuffling the visited rows for the anti-join, they are broadcast, scanned in place or joined by bucket.
        `reached` is counted to choose between the last two, unless `are_many` indicates that it is likely large.
        """
        visited = (
            [*self._settled, self._compared(self._parts)]
            if self._parts
            else self._settled
        )
        if all(part.is_small for part in visited):
            visited_dfs = [part.hinted for part in visited]
        elif are_many:
            visited_dfs = self._in_buckets(keys)
        else:
            candidates = stage(reached)
            reached = candidates.frame
            visited_dfs = (
                self._met(visited, keys, candidates)
                if candidates.is_small
                else self._in_buckets(keys)
            )
        for df in visited_dfs:
            condition = " AND ".join(f"_{name} = {name}" for name in keys)
            if "value" in df.columns:
                condition += " AND (_value > value) IS NOT TRUE"
            reached = reached.join(
                df.toDF(*(f"_{name}" for name in df.columns)),
                F.expr(condition),
                "left_anti",
            )
        return reached

    def _compared(self, parts: Sequence[Staged]) -> Staged:
        """Union the parts, keeping only the columns needed for comparison with new rows."""
        combined = _union_staged(parts)
        return Staged(combined.frame.drop(*self._ignored), combined.rows)

    def _met(
        self, visited: Sequence[Staged], keys: list[str], candidates: Staged
    ) -> list[DataFrame]:
        """Return visited rows matching a candidate's key. When values are compared, a key may appear once per part."""
        max_rows = candidates.rows * (
            1 if "value" in self._ignored else max(len(self._parts), 1)
        )
        return [
            broadcast_if_small(semi_join(part.frame, keys, candidates), max_rows)
            for part in visited
        ]

    def _in_buckets(self, keys: list[str]) -> list[DataFrame]:
        """Return the state as a few bucketed tables. A table is compacted only with at least as many newer rows."""
        if self._loose:
            while self._bucketed and self._bucketed[-1].rows <= sum(
                part.rows for part in self._loose
            ):
                self._loose.append(self._bucketed.pop())
            pending = self._compared(self._loose)
            spark = pending.frame.sparkSession
            buckets = BucketSpec(keys, get_max_tasks(pending.frame))
            folder = new_scratch_path(spark)
            table = buckets.read(
                spark,
                pending.frame.schema.toDDL(),
                {folder: buckets.write(pending.frame, folder)},
            )
            self._bucketed.append(Staged(table, pending.rows))
            self._loose = []
        return [table.frame.hint("merge") for table in self._bucketed]


def _union_staged(parts: Sequence[Staged]) -> Staged:
    return Staged(
        union_all(part.frame for part in parts), sum(part.rows for part in parts)
    )


def _expand_hops(
    reached: DataFrame,
    keyed_arcs: DataFrame,
    step_expr: str,
    keys: list[str],
    lanes: Sequence[str],
) -> DataFrame:
    """Run one multi-hop pass over broadcast arcs.

    Each hop reads its input once and emits it along with the newly reached rows, so the plan grows linearly.

    The optional `_breadth` column is the number of arcs a row's origin would follow if all its rows had the same
    fan-out. Each hop multiplies it by `_onward`, the out-degree of the node reached. Rows that exceed the budget are
    deferred to the next pass, and by Kraft's inequality the remaining rows together stay within it.
    """
    keyed_arcs = F.broadcast(keyed_arcs.withColumnRenamed("node", "leaving"))
    expand_condition = "is_new"
    current_fields = "true AS was_held"
    next_fields = "false AS was_held"
    aggs = [
        F.expr("min(value) AS value"),
        F.expr("NOT min(value) <=> min(if(was_held, value, NULL)) AS is_new"),
    ]
    if "_breadth" in reached.columns:
        expand_condition += f" AND _breadth <= {ARCS_PER_ORIGIN}"
        current_fields = f"NOT is_new OR {expand_condition} AS was_held, if(is_new, _breadth, 0) AS _breadth"
        next_fields += ", _breadth * zeroifnull(_onward) AS _breadth"
        aggs.append(F.expr("max(_breadth) AS _breadth"))
    inline_expr = f"inline(array(struct(node, value, {current_fields}), struct(target_id AS node, {step_expr} AS value, {next_fields})))"
    for _ in range(HOPS_PER_SMALL_PASS):
        reached = (
            reached.selectExpr("*", f"if({expand_condition}, node, NULL) AS leaving")
            .join(keyed_arcs, [*lanes, "leaving"], "left")
            .selectExpr(*keys, inline_expr)
            .where("node IS NOT NULL AND value IS NOT NULL")
            .groupBy(*keys, "node")
            .agg(*aggs)
        )
    return reached.drop("_breadth")
