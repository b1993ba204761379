"""Helpers for building test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgate import Store
from kithgate.sources.schemas import SCHEMAS, ddl
from kithgate.sources.tables import table_path

TODAY = date(2024, 7, 1)
NOON = datetime(2024, 6, 15, 12)


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl(table)))


def write_rows(path: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Write source table rows to a single Parquet file. Missing columns default to null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_source(source_dir: Path, rows_by_table: Mapping[str, Iterable[dict]]) -> str:
    """Write every source table to `source_dir`. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(
            table_path(str(source_dir), table), table, rows_by_table.get(table, [])
        )
    return str(source_dir)


def read_source(source_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(table_path(source_dir, table)).to_pylist(
            maps_as_pydicts="strict"
        )
        for table in SCHEMAS
    }


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(source_dir, table)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, source_dir)
    assert df.columns == expected_columns
    assert Counter(map(tuple, df.collect())) == Counter(expected_rows)


def contacts(*ids: int, **values) -> list[dict]:
    return [
        {"id": contact_id, "contact_type": "Individual", "is_deleted": False, **values}
        for contact_id in ids
    ]


def user(user_id: int, *rights: str) -> dict:
    return {"user_id": user_id, **dict.fromkeys(rights, True)}


def tie(key: int, a: int, b: int, *flags: str, **values) -> dict:
    """Build an active relationship row of type 1. `flags` are permission suffixes such as 'a_b' or 'b_a_v'."""
    permissions = {f"is_permission_{flag}": True for flag in flags}
    endpoints = {"contact_id_a": a, "contact_id_b": b}
    return {
        "id": key,
        **endpoints,
        "relationship_type_id": 1,
        "is_active": True,
        **permissions,
        **values,
    }


def change(change_id: int, op: str, key: int, **values) -> dict:
    """Build a change record that marks exactly the given fields as supplied."""
    return {
        "change_id": change_id,
        "ts": NOON,
        "op": op,
        "id": key,
        "supplied": list(values),
        **values,
    }


def create(change_id: int, key: int, a: int, b: int, **values) -> dict:
    return change(
        change_id,
        "create",
        key,
        **{"contact_id_a": a, "contact_id_b": b, "relationship_type_id": 1, **values},
    )


def request(request_id: int, action: str, **values) -> dict:
    return {
        "request_id": request_id,
        "batch_id": 1,
        "ts": NOON,
        "action": action,
        **values,
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def snapshot(store: Store, *tables: str) -> dict[str, Counter]:
    """Return each given table in the latest store version as a multiset of stringified rows."""
    version = store.latest()
    return {table: Counter(map(str, version.read(table).collect())) for table in tables}
