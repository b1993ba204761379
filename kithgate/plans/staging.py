"""Utilities for truncating lineage in a way that tolerates executor loss.

All data is written to the shared folder configured in the session's `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from kithgate.sources.files import Folder

# Maximum row count that may be broadcast or sorted in a single task.
SMALL_ROWS_SETTING = "spark.kithgate.smallRows"
DEFAULT_SMALL_ROWS = 500_000

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count and any other metrics observed during the write."""

    frame: DataFrame
    rows: int
    observed: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the row count is low enough to process in a single task."""
        return self.rows <= small_rows(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame to use in joins, with a broadcast hint if it is known to be small."""
        return broadcast_if_small(self.frame, self.rows)

    def restage(self, df: DataFrame) -> "Staged":
        """Stage a derived DataFrame, skipping the write if this one is small. `df` must not add rows."""
        return Staged(df, self.rows) if self.is_small else stage(df)


def small_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold for treating a DataFrame as small."""
    return int(spark.conf.get(SMALL_ROWS_SETTING, str(DEFAULT_SMALL_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows`, a counted upper bound, is small and all columns are fixed-width."""
    if max_rows <= small_rows(df.sparkSession) and _has_fixed_width(df.schema):
        return F.broadcast(df)
    return df


def stage(df: DataFrame, **aggregates: str) -> Staged:
    """Checkpoint a DataFrame, counting its rows and evaluating the named SQL aggregates in the same job.

    Most sessions never clean up checkpoints, so inside a `scratch_scope` the data is written as a table instead.
    """
    if _scoped_folder.get():
        return stage_as_table(df, **aggregates)
    _get_shared_folder(df.sparkSession)
    observed_df, observation = _observe(df, aggregates)
    checkpointed_df = observed_df.checkpoint()
    metrics = observation.get
    return Staged(checkpointed_df, metrics.pop("rows"), metrics)


def stage_as_table(df: DataFrame, **aggregates: str) -> Staged:
    """Stage a DataFrame as Parquet, giving downstream plans column pruning and accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. With iterative self-joins, that estimate
    is squared on every iteration until query planning stalls.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    observed_df, observation = _observe(df, aggregates)
    observed_df.write.parquet(path)
    metrics = observation.get
    return Staged(
        spark.read.schema(df.schema).parquet(path), metrics.pop("rows"), metrics
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors, valid until the application or enclosing scope ends."""
    folder = _scoped_folder.get() or _get_scratch_folder(
        spark, _get_shared_folder(spark)
    )
    return f"{folder}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so they do not accumulate in a long-running stream."""
    with Folder(spark, _get_shared_folder(spark)).short_lived_child() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


@contextmanager
def staging_tables(spark: SparkSession) -> Iterator[None]:
    """Make `stage` write Parquet tables inside the block, for loops that repeatedly scan only a few columns."""
    token = _scoped_folder.set(
        _scoped_folder.get() or _get_scratch_folder(spark, _get_shared_folder(spark))
    )
    try:
        yield
    finally:
        _scoped_folder.reset(token)


@cache
def _get_scratch_folder(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).temporary_child()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kithgate-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def _observe(
    df: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    columns = [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(1)", **aggregates}.items()
    ]
    return df.observe(observation, *columns), observation


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(
            _has_fixed_width(struct_field.dataType) for struct_field in data_type
        )
    return isinstance(data_type, (BooleanType, NumericType, DateType, TimestampNTZType))
