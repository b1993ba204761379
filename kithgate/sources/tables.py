"""Lazy access to the source tables used by operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithgate.sources.schemas import SCHEMAS, ddl


def table_path(source_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return the table's path under `source_dir`, which may be a single file or a directory."""
    return f"{source_dir}/{table}.{file_format}"


class Tables:
    """Expose source tables as attributes, such as `tables.contact`. Each is loaded on first access.

    `read_table` maps a table name to its DataFrame, so `Tables(spark.table)` reads from the catalog.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"no table is called {table}")
        df = self._read(table)
        setattr(self, table, df)
        return df

    @classmethod
    def from_folder(
        cls, spark: SparkSession, source_dir: str, file_format: str = "parquet"
    ) -> Tables:
        """Read `<source_dir>/<table>.<file_format>` (parquet, orc or json) using the declared schemas."""
        return cls(
            lambda table: spark.read.load(
                table_path(source_dir, table, file_format), file_format, ddl(table)
            )
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, for what-if analysis."""
        return Tables(
            lambda table: (
                overrides[table] if table in overrides else getattr(self, table)
            )
        )
