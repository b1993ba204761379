"""Validate creates and edits from the relationship change feed.

Each change lists the columns that its caller sent in `supplied`, which distinguishes an explicit null from
an omitted value. Values in all other columns are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.duplicates import (
    SUPPLIED_MASK,
    on_same_ties,
    on_shared_ties,
    with_matches,
    with_signature,
)
from kithgate.operators.type_rules import check_rules, force_permissions
from kithgate.plans.joins import skew_join, union_all
from kithgate.plans.staging import stage_as_table
from kithgate.sources.schemas import (
    ENDPOINT_AND_TYPE_COLUMNS,
    PERMISSION_FLAGS,
    RELATIONSHIP_DATES,
    RELATIONSHIP_FIELDS,
)
from kithgate.sources.tables import Tables

# SQL defaults for fields that a new relationship does not supply. Other columns stay null.
DEFAULTS = {
    "is_active": "true",
    "description": "''",
    **dict.fromkeys(PERMISSION_FLAGS, "false"),
}


def sets_field(field: str) -> str:
    """Build a SQL predicate for whether a change sets the field. An explicit null only clears date fields."""
    is_supplied = f"array_contains(supplied, '{field}') IS TRUE"
    return (
        is_supplied
        if field in RELATIONSHIP_DATES
        else f"({is_supplied} AND {field} IS NOT NULL)"
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and null out every field that they do not supply."""
    return changes.dropDuplicates(["change_id"]).selectExpr(
        "change_id",
        "op",
        "id",
        *(
            f"if(array_contains(supplied, '{name}'), {name}, NULL) AS {name}"
            for name in RELATIONSHIP_FIELDS
        ),
        "supplied",
    )


def get_latest_edits(changes: DataFrame, field: str) -> DataFrame:
    """Return the `change_id` and `new_value` of the latest edit that sets the field, per relationship `id`."""
    return (
        changes.where(f"op = 'edit' AND {sets_field(field)}")
        .groupBy("id")
        .agg(
            F.expr("max(change_id) AS change_id"),
            F.expr(f"max_by({field}, change_id) AS new_value"),
        )
    )


def clear_superseded_fields(
    changes: DataFrame, field_versions: DataFrame | None
) -> DataFrame:
    """Remove fields that a newer change has set from `supplied`. `field_versions` holds change ids by field."""
    if field_versions is None:
        return changes
    latest_versions_sql = ", ".join(
        f"'{name}', max({name})" for name in field_versions.drop("id").columns
    )
    versions_by_id = field_versions.join(
        changes.select("id").distinct(), "id", "left_semi"
    ).groupBy("id")
    remaining_fields = F.expr(
        "filter(supplied, name -> (try_element_at(_saved_at, name) > change_id) IS NOT TRUE)"
    )
    versioned = skew_join(
        changes,
        versions_by_id.agg(F.expr(f"map({latest_versions_sql}) AS _saved_at")),
        ["id"],
        "left",
    )
    return versioned.withColumn("supplied", remaining_fields).select(*changes.columns)


def apply_relationship_defaults(
    rows: DataFrame, relationship_types: DataFrame
) -> DataFrame:
    """Fill in the defaults of new relationships and the permissions that their types force."""
    filled = rows.withColumns(
        {name: F.expr(f"coalesce({name}, {value})") for name, value in DEFAULTS.items()}
    )
    return force_permissions(filled, relationship_types).drop("was_forced")


def validate_creates(changes: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct creates with their `outcome`, as if processed sequentially in change_id order.

    A create is a 'duplicate' if it matches a stored relationship or an earlier 'valid' create. Otherwise
    it is 'valid' or 'invalid' according to its type's rules.
    """
    creates = normalize_changes(changes.where("op = 'create'"))
    incoming = stage_as_table(
        with_signature(check_rules(creates, tables), SUPPLIED_MASK)
    ).frame
    stored = on_same_ties(tables.contact_relationship, incoming)
    flagged = stage_as_table(
        with_matches(incoming, stored).selectExpr(
            *incoming.columns, "first_match IS NOT NULL AS is_stored"
        )
    ).frame
    # A create with a unique `tie` key can neither duplicate another create nor be duplicated by one.
    accepted = _first_come(
        stage_as_table(
            on_shared_ties(flagged).where("is_valid AND NOT is_stored")
        ).frame
    )
    outcome = """
        CASE WHEN is_stored OR first_match < change_id THEN 'duplicate'
             WHEN is_valid THEN 'valid'
             ELSE 'invalid'
        END AS outcome"""
    return _match_among_creates(flagged, accepted).selectExpr(*creates.columns, outcome)


def validate_edits(changes: DataFrame, tables: Tables) -> DataFrame:
    """Validate each distinct edit independently, filling in missing endpoints and type from the stored row.

    The `outcome` is, in order of precedence, 'not_found', 'duplicate' (of another stored relationship),
    'saved' or 'invalid'.
    """
    edits = normalize_changes(changes.where("op = 'edit'"))
    stored = tables.contact_relationship.selectExpr(
        "id", f"struct({', '.join(ENDPOINT_AND_TYPE_COLUMNS)}) AS stored"
    )
    filled = edits.join(stored, "id", "left").withColumns(
        {
            name: F.expr(f"if(stored IS NULL, NULL, coalesce({name}, stored.{name}))")
            for name in ENDPOINT_AND_TYPE_COLUMNS
        }
    )
    incoming = stage_as_table(
        with_signature(check_rules(filled, tables), SUPPLIED_MASK)
    ).frame
    outcome = """
        CASE WHEN stored IS NULL THEN 'not_found'
             WHEN first_match != id OR last_match != id THEN 'duplicate'
             WHEN is_valid THEN 'saved'
             ELSE 'invalid'
        END AS outcome"""
    return with_matches(
        incoming, on_same_ties(tables.contact_relationship, incoming)
    ).selectExpr(*edits.columns, outcome)


def _first_come(contenders: DataFrame) -> DataFrame:
    """Deduplicate creates in change_id order, dropping any that match an earlier accepted create.

    Matching is not transitive, so a create that only matches a rejected one is still accepted. Each pass
    accepts the creates with no earlier match left and drops their duplicates. A matched row never has fewer
    values than the row being checked, so match chains are short and few passes are needed.
    """
    accepted = []
    while True:
        ranked = stage_as_table(
            _match_among_creates(contenders, contenders).selectExpr(
                *contenders.columns, "first_match = change_id AS leads"
            ),
            trailing="count_if(NOT leads)",
        )
        accepted.append(ranked.frame.where("leads").drop("leads"))
        if not ranked.observed["trailing"]:
            return union_all(accepted)
        contenders = (
            _match_among_creates(ranked.frame.where("NOT leads"), accepted[-1])
            .where("first_match IS NULL OR first_match > change_id")
            .select(*contenders.columns)
        )


def _match_among_creates(incoming: DataFrame, creates: DataFrame) -> DataFrame:
    return with_matches(incoming, creates.drop("signature"), "change_id")
