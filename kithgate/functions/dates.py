"""Derive a relationship's status from its dates and active flag. Dates are inclusive; null means unbounded."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status filters for relationship lists. Unlike `is_live`, they ignore the start date.
_STATUS_CONDITIONS = {
    "all": "true",
    "current": "is_active IS TRUE AND NOT {ended}",
    "past": "is_active IS TRUE AND {ended}",
    "disabled": "is_active IS FALSE",
    "inactive": "is_active IS FALSE OR {ended}",
}

STATUSES = tuple(_STATUS_CONDITIONS)


def date_literal(day: date) -> str:
    """Format a date as a Spark SQL literal."""
    return f"DATE '{day.isoformat()}'"


def is_live(as_of: date) -> Column:
    """Test whether a relationship is active, started and not ended. Only these grant access and pass on memberships."""
    as_of_sql = date_literal(as_of)
    return F.expr(
        f"is_active AND (start_date IS NULL OR start_date <= {as_of_sql}) AND (end_date IS NULL OR end_date >= {as_of_sql})"
    )


def has_status(status: str, as_of: date) -> Column:
    """Test whether a relationship matches the given filter from `STATUSES`. The result is never null."""
    if status not in _STATUS_CONDITIONS:
        raise ValueError(f"status must be one of {STATUSES}, not {status!r}")
    ended = f"(end_date IS NOT NULL AND end_date < {date_literal(as_of)})"
    return F.expr(_STATUS_CONDITIONS[status].format(ended=ended))


def status_label(as_of: date) -> Column:
    """Return 'disabled', 'past' or 'current', or null if `is_active` is null."""
    return F.coalesce(
        *(
            F.when(has_status(status, as_of), status)
            for status in ("disabled", "past", "current")
        )
    )
