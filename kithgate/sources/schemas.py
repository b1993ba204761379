"""Schemas for all source tables. The first column of each table is its primary key."""

PERMISSION_FLAGS = (
    "is_permission_a_b",
    "is_permission_b_a",
    "is_permission_a_b_v",
    "is_permission_b_a_v",
)

# Required columns of a relationship.
ENDPOINT_AND_TYPE_COLUMNS = ("contact_id_a", "contact_id_b", "relationship_type_id")

RELATIONSHIP_DATES = ("start_date", "end_date")

# Relationship columns that a change event can set: all except id.
RELATIONSHIP_FIELDS = {
    **dict.fromkeys(ENDPOINT_AND_TYPE_COLUMNS, "bigint"),
    **dict.fromkeys(RELATIONSHIP_DATES, "date"),
    "is_active": "boolean",
    "description": "string",
    **dict.fromkeys(PERMISSION_FLAGS, "boolean"),
    "case_id": "bigint",
    "custom": "map<string,string>",
}

RIGHTS = (
    "view_all",
    "edit_all",
    "view_assigned",
    "edit_assigned",
    "view_self",
    "edit_self",
    "access_deleted",
    "access_all_cases",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "contact": {
        "id": "bigint",
        "contact_type": "string",
        "contact_sub_type": "array<string>",
        "sort_name": "string",
        "display_name": "string",
        "job_title": "string",
        "employer_id": "bigint",
        "organization_name": "string",
        "is_deleted": "boolean",
        "is_deceased": "boolean",
        "primary_contact_id": "bigint",
        "tags": "array<string>",
        "addresses": (
            "array<struct<is_primary:boolean,street_address:string,city:string,"
            "postal_code:string,state:string,country:string>>"
        ),
        "emails": "array<struct<is_primary:boolean,email:string>>",
        "phones": "array<struct<is_primary:boolean,phone:string>>",
    },
    "contact_relationship": {"id": "bigint", **RELATIONSHIP_FIELDS},
    "relationship_type": {
        "id": "bigint",
        "name_a_b": "string",
        "name_b_a": "string",
        "label_a_b": "string",
        "label_b_a": "string",
        "contact_type_a": "string",
        "contact_type_b": "string",
        "contact_sub_type_a": "string",
        "contact_sub_type_b": "string",
        "always_permission_a_b": "boolean",
        "always_permission_b_a": "boolean",
    },
    "relationship_change": {
        "change_id": "bigint",
        "ts": "timestamp_ntz",
        "op": "string",
        "id": "bigint",
        **RELATIONSHIP_FIELDS,
        "supplied": "array<string>",
    },
    "capability": {"user_id": "bigint", **dict.fromkeys(RIGHTS, "boolean")},
    "contact_group": {
        "id": "bigint",
        "name": "string",
        "title": "string",
        "visibility": "string",
        "is_active": "boolean",
        "is_hidden": "boolean",
        "saved_search_id": "bigint",
        "saved_search": (
            "struct<contact_type:string,contact_sub_type:string,tag:string,city:string,operator:string>"
        ),
        "parent_id": "bigint",
    },
    "group_contact": {
        "id": "bigint",
        "group_id": "bigint",
        "contact_id": "bigint",
        "status": "string",
    },
    "subscription_history": {
        "id": "bigint",
        "group_id": "bigint",
        "contact_id": "bigint",
        "date": "timestamp_ntz",
        "method": "string",
        "status": "string",
        "tracking": "string",
    },
    "membership": {
        "id": "bigint",
        "contact_id": "bigint",
        "membership_type_id": "bigint",
        "status": "string",
        "owner_membership_id": "bigint",
        "max_related": "int",
        "join_date": "date",
        "start_date": "date",
        "end_date": "date",
    },
    "membership_type": {
        "id": "bigint",
        "name": "string",
        "relationship_type_id": "array<bigint>",
        "relationship_direction": "array<string>",
    },
    "contact_record": {
        "id": "bigint",
        "record_type": "string",
        "contact_id": "bigint",
        "source_contact_id": "bigint",
        "group_id": "bigint",
        "ts": "timestamp_ntz",
        "status": "string",
        "amount": "decimal(12,2)",
        "details": "string",
    },
    "user_request": {
        "request_id": "bigint",
        "batch_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "action": "string",
        "contact_id": "bigint",
        "other_id": "bigint",
        "group_id": "bigint",
        "page": "int",
        "page_size": "int",
        "params": "map<string,string>",
    },
}

# Non-nullable columns, in addition to each table's primary key.
REQUIRED_COLUMNS = {
    "contact_relationship": ENDPOINT_AND_TYPE_COLUMNS,
    "relationship_change": ("ts", "op", "id"),
    "group_contact": ("group_id", "contact_id"),
    "subscription_history": ("group_id", "contact_id"),
    "membership": ("contact_id", "membership_type_id"),
    "contact_record": ("record_type",),
    "user_request": ("batch_id", "ts", "action"),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def get_primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(SCHEMAS[table]))


def validate_columns(table: str, actual_dtypes: dict[str, str]) -> None:
    """Raise SchemaMismatch if a declared column is missing or has the wrong type. Extra columns are allowed."""
    mismatches = [
        f"{name} should be {dtype} but is {actual_dtypes.get(name, 'missing')}"
        for name, dtype in SCHEMAS[table].items()
        if actual_dtypes.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
