"""Build JSON search criteria from columns or literals.

    {"and": [...]}    {"or": [...]}    {"not": {...}}
    {"field": "job_title", "equals": "nurse"}
    {"field": "emails.email", "contains": "@example."}
    {"field": "addresses.primary.postal_code", "from": "01000", "to": "39999"}

A field is a contact table column, a struct field of an array's entries (optionally `primary` entries only), or
`groups`, the ids of the groups in which the contact's status is 'Added'. An array matches if any entry does. Numbers
compare numerically. Strings compare by code point, untrimmed, and lowercased unless the predicate has `"exact": true`.
Ranges are inclusive and may be open-ended. A null, empty or missing value on either side never matches, so the
predicate's "not" is true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = Column | str | float | bool | None


def equals(field: str, value: Value, exact: bool = False) -> Column:
    """Build a criterion that matches when the field equals the value."""
    return _leaf_criterion(field, exact, {"equals": value})


def contains(field: str, substring: Value, exact: bool = False) -> Column:
    """Build a criterion that matches when the field contains the literal substring."""
    return _leaf_criterion(field, exact, {"contains": substring})


def between(
    field: str,
    lower_bound: Value = None,
    upper_bound: Value = None,
    exact: bool = False,
) -> Column:
    """Build a criterion that matches when the field is within an inclusive range."""
    return _leaf_criterion(field, exact, {"from": lower_bound, "to": upper_bound})


def all_of(*criteria: Column) -> Column:
    """Combine criteria with AND, ignoring nulls. If none remain, every contact matches."""
    return F.format_string('{"and":[%s]}', F.concat_ws(",", *criteria))


def any_of(*criteria: Column) -> Column:
    """Combine criteria with OR, ignoring nulls. If none remain, no contact matches."""
    return F.format_string('{"or":[%s]}', F.concat_ws(",", *criteria))


def negate(criterion: Column) -> Column:
    """Negate a criterion."""
    return F.concat(F.lit('{"not":'), criterion, F.lit("}"))


def of_form(match_any: Column, *form_fields: tuple[Column, Column]) -> Column:
    """Combine the non-empty (value, criterion) form fields with AND or OR. An empty form matches every contact."""
    criteria = [
        F.when(value.cast("string") != "", criterion)
        for value, criterion in form_fields
    ]
    return F.when(
        match_any & F.coalesce(*criteria).isNotNull(), any_of(*criteria)
    ).otherwise(all_of(*criteria))


def _leaf_criterion(field: str, exact: bool, operands: dict[str, Value]) -> Column:
    values = [
        F.lit(value).cast("string").alias(name) for name, value in operands.items()
    ]
    return F.to_json(
        F.struct(F.lit(field).alias("field"), *values, F.lit(exact).alias("exact"))
    )
