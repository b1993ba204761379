"""Parquet files that are hash-bucketed and sorted by key, so that joins on the key avoid shuffling them.

Spark reads bucketing metadata only from its catalog, so the files are temporarily registered as an external table
while they are written or opened. Dropping that table does not delete the files.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgate.sources.files import Folder

_BUCKET_IN_FILE_NAME = re.compile(r"^part-.*_(\d+)\.c\d+")


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets. Use unique or near-unique `keys` to avoid skew, as a key's rows share one file."""

    keys: Sequence[str]
    count: int

    @property
    def of_row(self) -> Column:
        """Column expression that computes each row's bucket id."""
        return F.pmod(F.hash(*self.keys), self.count)

    def write(self, rows: DataFrame, folder: str) -> list[int]:
        """Write one file per bucket to a new folder and return the ids of the non-empty buckets."""
        repartitioned = rows.repartitionById(self.count, self.of_row)
        writer = repartitioned.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        with _temp_catalog_table(rows.sparkSession) as table:
            writer.saveAsTable(table, "parquet", path=folder)
        matches = map(
            _BUCKET_IN_FILE_NAME.match, Folder(rows.sparkSession, folder).names()
        )
        return sorted({int(match[1]) for match in matches if match})

    def read(
        self,
        spark: SparkSession,
        schema: str,
        buckets_by_folder: Mapping[str, Sequence[int]],
    ) -> DataFrame:
        """Read the given buckets from each folder as a single table. All folders must have the same parent."""
        bucket_patterns = {
            folder: ",".join(f"{bucket:05d}" for bucket in buckets_by_folder[folder])
            for folder in buckets_by_folder
            if buckets_by_folder[folder]
        }
        if not bucket_patterns:
            return spark.read.schema(schema).parquet()
        parent = next(iter(bucket_patterns)).rpartition("/")[0]
        file_globs = ",".join(
            f"{folder.rpartition('/')[2]}/*_{{{bucket_ids}}}.c*"
            for folder, bucket_ids in bucket_patterns.items()
        )
        keys = ", ".join(f"`{key}`" for key in self.keys)
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count:d} BUCKETS"
        )
        with _temp_catalog_table(spark) as table:
            create_sql = f"CREATE TABLE {table} ({schema}) USING parquet {bucket_clause} LOCATION :files"
            spark.sql(create_sql, args={"files": f"{parent}/{{{file_globs}}}"})
            return spark.table(table)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table = f"spark_catalog.default.kithgate_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
