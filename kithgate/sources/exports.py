"""Read and write source tables as raw text: CSV with a header, or JSON Lines.

Booleans are encoded as 1, 0 or empty, dates as YYYYMMDD or the string 'null', and maps as lists of key-value pairs.
In CSV, lists are JSON-encoded and line breaks are backslash-escaped. Each record is therefore one line in both
formats, so large files can be split across tasks and a corrupt line cannot affect adjacent records. CSV input may
also contain lists in the legacy application's packed format.
"""

from pyspark.sql import DataFrame, SparkSession

from kithgate.functions import raw
from kithgate.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, get_primary_key

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {"csv": _CSV_DIALECT, "json": {}}

# Without an explicit null marker, the CSV reader also parses quoted empty strings as null.
_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "nullValue": r"\N", "enforceSchema": False},
    "json": {},
}

FORMATS = tuple(_WRITE_OPTIONS)

_MAP_TYPE = "map<string,string>"
_MAP_ENTRIES_TYPE = "array<struct<key:string,value:string>>"


def write_export(df: DataFrame, table: str, folder: str, file_format: str) -> None:
    """Write a table's declared columns in the raw export format. The folder must not already exist."""
    columns = [
        f"{_to_raw_sql(name, dtype, file_format)} AS {name}"
        for name, dtype in SCHEMAS[table].items()
    ]
    df.selectExpr(*columns).write.save(
        folder, file_format, **_WRITE_OPTIONS[file_format]
    )


def read_export(
    spark: SparkSession, table: str, folder: str, file_format: str
) -> DataFrame:
    """Parse an export into the table's declared schema, one row per line.

    For an invalid line, `error` is either 'unreadable' or the name of the first invalid column,
    and `raw` holds the line's content. Both are null for valid rows.
    """
    columns = SCHEMAS[table]
    raw_schema = ", ".join(
        f"{name} {_get_raw_type(dtype, file_format)}" for name, dtype in columns.items()
    )
    raw_df = spark.read.load(
        folder,
        file_format,
        f"{raw_schema}, _line string",
        columnNameOfCorruptRecord="_line",
        **_READ_OPTIONS[file_format],
    )
    required_columns = (get_primary_key(table), *REQUIRED_COLUMNS.get(table, ()))
    typed_fields = ", ".join(
        f"{_from_raw_sql(name, dtype, file_format)} AS {name}"
        for name, dtype in columns.items()
    )
    error_cases = " ".join(
        f"WHEN {_is_invalid_sql(name, dtype, name in required_columns)} THEN '{name}'"
        for name, dtype in columns.items()
    )
    return (
        raw_df.selectExpr("*", f"struct({typed_fields}) AS typed")
        .selectExpr(
            "*",
            f"CASE WHEN _line IS NOT NULL THEN 'unreadable' {error_cases} END AS error",
        )
        .selectExpr(
            "typed.*",
            "error",
            f"if(error IS NULL, NULL, coalesce(_line, to_json(struct({', '.join(columns)})))) AS raw",
        )
    )


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array", "map", "struct"))


def _get_raw_type(dtype: str, file_format: str) -> str:
    if file_format == "csv" or not _is_nested(dtype):
        return "string"
    return _MAP_ENTRIES_TYPE if dtype == _MAP_TYPE else dtype


def _to_raw_sql(name: str, dtype: str, file_format: str) -> str:
    if dtype == _MAP_TYPE:
        return _to_raw_sql(f"map_entries({name})", _MAP_ENTRIES_TYPE, file_format)
    if dtype == "boolean":
        return f"int({name})"
    if dtype == "date":
        return raw.format_date(name)
    if dtype == "timestamp_ntz":
        return f"string({name})"
    if file_format == "csv" and dtype == "string":
        return raw.escape(name)
    if file_format == "csv" and _is_nested(dtype):
        return f"to_json({name})"
    return name


def _from_raw_sql(name: str, dtype: str, file_format: str) -> str:
    if dtype == _MAP_TYPE:
        return raw.entries_to_map(_from_raw_sql(name, _MAP_ENTRIES_TYPE, file_format))
    if dtype == "boolean":
        return f"CASE {name} WHEN '1' THEN true WHEN '0' THEN false END"
    if dtype == "date":
        return raw.parse_date(name)
    if file_format == "csv" and dtype == "string":
        return raw.unescape(name)
    if file_format == "csv" and dtype in ("array<string>", "array<bigint>"):
        return f"if(startswith({name}, '['), from_json({name}, '{dtype}'), try_cast({raw.unpack_list(name)} AS {dtype}))"
    if file_format == "csv" and _is_nested(dtype):
        return f"from_json({name}, '{dtype}')"
    return f"try_cast({name} AS {dtype})"


def _is_invalid_sql(name: str, dtype: str, is_required: bool) -> str:
    if is_required:
        return f"typed.{name} IS NULL"
    null_markers = "'', 'null'" if dtype == "date" else "''"
    return f"typed.{name} IS NULL AND string({name}) NOT IN ({null_markers})"
