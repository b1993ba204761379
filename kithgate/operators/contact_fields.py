"""Searchable contact fields, derived from the contact table's schema.

Every field is normalized to an array of order-preserving strings, so one predicate works for all data types.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, NumericType, StructType

from kithgate.sources.tables import Tables

GROUPS_FIELD = "groups"


@dataclass(frozen=True)
class Field:
    """A searchable contact field, exposed as an array of `values`."""

    values: Column
    is_number: bool


def get_contact_fields(schema: StructType) -> dict[str, Field]:
    """Return the searchable fields keyed by name; see `functions.criteria`."""
    fields = {GROUPS_FIELD: Field(F.col("_groups"), True)}
    for column in schema:
        values = F.col(f"`{column.name}`")
        data_type = column.dataType
        values, data_type = (
            (values, data_type.elementType)
            if isinstance(data_type, ArrayType)
            else (F.array(values), data_type)
        )
        if isinstance(data_type, AtomicType):
            fields[column.name] = Field(values, isinstance(data_type, NumericType))
        elif isinstance(data_type, StructType):
            struct_arrays = {column.name: values}
            if "is_primary" in data_type.names:
                struct_arrays[f"{column.name}.primary"] = F.filter(
                    values, lambda entry: entry["is_primary"]
                )
            for name, entries in struct_arrays.items():
                for subfield in data_type:
                    is_number = isinstance(subfield.dataType, NumericType)
                    fields[f"{name}.{subfield.name}"] = Field(
                        entries[subfield.name], is_number
                    )
    return fields


def normalize_value(value: Column, mode: Column) -> Column:
    """Normalize a value to a string using `mode`: 'exact', 'lower' or 'number'. Empty or unparsable values become null.

    Numbers are offset to be positive and zero-padded, so that lexicographic order matches numeric order.
    """
    text = F.nullif(value.cast("string"), F.lit(""))
    padded_number = F.lpad(
        (text.try_cast("decimal(30, 10)") + F.expr(f"{10**20}BD")).cast("string"),
        32,
        "0",
    )
    return (
        F.when(mode == "number", padded_number)
        .when(mode == "lower", F.lower(text))
        .otherwise(text)
    )


def get_contact_values(tables: Tables, field_specs: list[tuple[str, str]]) -> DataFrame:
    """Return each `contact_id` with `values`: one array of normalized strings per (field, mode) in `field_specs`."""
    contacts = tables.contact
    fields = get_contact_fields(tables.contact.schema)
    if any(field == GROUPS_FIELD for field, _ in field_specs):
        memberships = tables.group_contact.where("status = 'Added'").groupBy(
            F.col("contact_id").alias("id")
        )
        contacts = contacts.join(
            memberships.agg(F.collect_set("group_id").alias("_groups")), "id", "left"
        )

    def normalize_field(field: str, mode: str) -> Column:
        return F.array_compact(
            F.transform(
                fields[field].values, lambda value: normalize_value(value, F.lit(mode))
            )
        )

    values = F.array(*(normalize_field(*spec) for spec in field_specs)).cast(
        "array<array<string>>"
    )
    return contacts.select(F.col("id").alias("contact_id"), values.alias("values"))
