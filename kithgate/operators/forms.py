"""Parse and validate raw relationship form submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions import raw
from kithgate.functions.contacts import custom_fingerprint
from kithgate.operators.duplicates import TIE
from kithgate.operators.type_rules import check_rules
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage_as_table
from kithgate.sources.schemas import PERMISSION_FLAGS, RELATIONSHIP_DATES
from kithgate.sources.tables import Tables

# A type id and a direction that gives the side of the form's own contact, such as 5_a_b.
_TYPE_TOKEN_PATTERN = r"^[0-9]{1,18}_(a_b|b_a)\z"

_FLAGS = ("is_active", *PERMISSION_FLAGS)

_ERROR_EXPR = f"""
    CASE WHEN contact_id IS NULL OR other_id IS NULL THEN 'contact'
         WHEN (relationship_type_id RLIKE r'{_TYPE_TOKEN_PATTERN}') IS NOT TRUE THEN 'type'
         WHEN {" OR ".join(map(raw.is_bad_date, RELATIONSHIP_DATES))} THEN 'date'
         WHEN {" OR ".join(map(raw.is_bad_flag, _FLAGS))} THEN 'flag'
    END"""

_TYPED_COLUMNS = {
    "contact_id_a": "if(endswith(relationship_type_id, 'a_b'), contact_id, other_id)",
    "contact_id_b": "if(endswith(relationship_type_id, 'a_b'), other_id, contact_id)",
    "relationship_type_id": "try_cast(substring_index(relationship_type_id, '_', 1) AS bigint)",
    **{name: raw.parse_date(name) for name in RELATIONSHIP_DATES},
    "is_active": "coalesce(is_active = '1', true)",
    "description": "coalesce(description, '')",
    **{name: f"{name} <=> '1'" for name in PERMISSION_FLAGS},
}

FORM_FIELDS = tuple(_TYPED_COLUMNS)


def parse_forms(requests: DataFrame) -> DataFrame:
    """Parse each distinct 'relate' request into a typed row, preserving the submitted values in `raw`.

    A malformed form has an `error` of 'contact', 'type', 'date' or 'flag', and null typed columns. The type
    token determines which contact becomes A; the permission flags are never swapped.
    """
    fields = ("relationship_type_id", *RELATIONSHIP_DATES, "description", *_FLAGS)
    return (
        requests.where("action = 'relate'")
        .dropDuplicates(["request_id"])
        .selectExpr("*", *(f"trim(params['{name}']) AS {name}" for name in fields))
        .selectExpr("*", f"{_ERROR_EXPR} AS error")
        .selectExpr(
            "request_id",
            "batch_id",
            "error",
            *(
                f"if(error IS NULL, {value}, NULL) AS {name}"
                for name, value in _TYPED_COLUMNS.items()
            ),
            "struct(contact_id, other_id, params) AS raw",
        )
    )


def validate_forms(forms: DataFrame, tables: Tables) -> DataFrame:
    """Add an `outcome` to parsed forms: 'malformed', 'invalid', 'duplicate' or 'valid', in order of precedence.

    Duplicates are detected by type and endpoints only, against stored relationships that have no custom
    values and against earlier valid forms.
    """
    checked = stage_as_table(
        check_rules(forms, tables).selectExpr("*", f"{TIE} AS tie")
    ).frame
    stored = tables.contact_relationship.where(
        f"{custom_fingerprint('custom')} = ''"
    ).selectExpr(f"{TIE} AS tie")
    earliest_requests = (
        checked.where("is_valid")
        .groupBy("tie")
        .agg(F.expr("min(request_id) AS request_id"))
    )
    existing_keys = skew_join(
        stored, earliest_requests, ["tie"], "left_semi"
    ).distinct()
    accepted = earliest_requests.join(existing_keys, "tie", "left_anti").selectExpr(
        "request_id", "true AS is_accepted"
    )
    outcome = """
        CASE WHEN error IS NOT NULL THEN 'malformed'
             WHEN NOT is_valid THEN 'invalid'
             WHEN is_accepted THEN 'valid'
             ELSE 'duplicate'
        END AS outcome"""
    return checked.join(accepted, "request_id", "left").selectExpr(
        *forms.columns, outcome
    )
