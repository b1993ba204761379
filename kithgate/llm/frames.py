"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgate.plans.staging import stage
from kithgate.sources.tables import table_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 20


def read_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """Read `<directory>/<table>.parquet`."""
    return spark.read.parquet(table_path(directory, table))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    An executor holds several off-heap copies of each batch, and text columns easily fill the default 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can always decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    nested = df.select(F.struct("*").alias("given"), struct_col.alias("added"))
    field_names = nested.schema["added"].dataType.names
    replaced = {name.lower() for name in field_names}
    retained_cols = [
        F.col("given")[name].alias(name)
        for name in df.columns
        if name.lower() not in replaced
    ]
    return nested.select(
        *retained_cols, *(F.col("added")[name].alias(name) for name in field_names)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key` and keep one row per key: the one whose JSON representation sorts last.

    Only the keys are shuffled to find duplicates, and only rows with duplicate keys are shuffled in full.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = stage(df.groupBy(key).count().where("count > 1").select(key))
    if not duplicate_keys.rows:
        return df
    unique_df, duplicates_df = (
        df.join(
            duplicate_keys.hinted.toDF("repeated").alias("ids"),
            df[key] == F.col("ids.repeated"),
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    nested = duplicates_df.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    return unique_df.union(
        nested.groupBy("id")
        .agg(F.expr("max_by(row, to_json(row)) AS row"))
        .select("row.*")
    )


def bisect_right_column(bounds: Sequence[float], value: Column) -> Column:
    """Count the ascending `bounds` that are less than or equal to `value`, using binary search."""
    if not bounds:
        return F.lit(0)
    lookup = F.lit(list(bounds))
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(lookup, low + step - 1) <= value, low + step
        ).otherwise(low),
    )
