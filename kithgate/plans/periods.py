"""Date intervals represented as inclusive ranges of epoch days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentinel day number greater than any date. It marks an unbounded end; its negative marks an unbounded start.
_UNBOUNDED_DAY = 2**40


def to_day_numbers(df: DataFrame) -> DataFrame:
    """Replace `start_date` and `end_date` with epoch days `first_day` and `last_day`, dropping empty ranges."""
    return df.selectExpr(
        "* EXCEPT (start_date, end_date)",
        f"coalesce(unix_date(start_date), -{_UNBOUNDED_DAY}) AS first_day",
        f"coalesce(unix_date(end_date), {_UNBOUNDED_DAY}) AS last_day",
    ).where("first_day <= last_day")


def to_date_ranges(periods: DataFrame) -> DataFrame:
    """Convert `first_day` and `last_day` back to dates, using null where unbounded."""
    return periods.withColumns(
        {
            name: F.expr(f"date_from_unix_date(try_cast({name} AS int))")
            for name in ("first_day", "last_day")
        }
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent periods and number the results in `period_number`.

    Periods that start on the same day are aggregated first, so a window holds at most one row per calendar
    day, however many rows the key has.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        periods.groupBy(*keys, "first_day")
        .agg(F.expr("max(last_day) AS last_day"))
        .selectExpr(
            "*", f"max(last_day) OVER ({window_prefix} 1 PRECEDING) AS covered_to"
        )
        .selectExpr(
            "*",
            f"int(count_if(covered_to IS NULL OR first_day > covered_to + 1) OVER ({window_prefix} CURRENT ROW))"
            " AS period_number",
        )
        .groupBy(*keys, "period_number")
        .agg(F.expr("min(first_day) AS first_day"), F.expr("max(last_day) AS last_day"))
    )
