"""Endpoint validation rules and forced permissions for relationship types.

A type may require a contact type and a subtype at each endpoint. A null or empty rule matches any contact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.plans.staging import stage_as_table
from kithgate.sources.tables import Tables

# Maps each permission flag that can be forced on save to the relationship type setting that forces it.
FORCED_FLAGS = {
    "is_permission_a_b": "always_permission_a_b",
    "is_permission_b_a": "always_permission_b_a",
}

_RULE_COLUMNS = (
    "contact_type_a",
    "contact_type_b",
    "contact_sub_type_a",
    "contact_sub_type_b",
)


def get_applicable_types(
    contacts: DataFrame,
    types: DataFrame,
    *,
    other_type: str | None = None,
    subtype_only: bool = False,
    ignore_rules: bool = False,
    text: str = "label",
    prefer: str | None = "a_b",
) -> DataFrame:
    """Return the relationship types and directions available to each contact, with their sort `position`.

    `other_type` is the target contact's type, if known. `subtype_only` keeps only types that require one of the
    contact's subtypes. `text` selects the display text, 'label' or 'name'. If several of a contact's options
    have the same text, only those in the direction `prefer` are kept; None keeps them all.

    Options are computed once per distinct combination of contact type and subtypes.
    """
    options = _expand_type_directions(types, text)
    if ignore_rules:
        options = options.withColumns(
            {"type_rule": F.lit(""), "subtype_rule": F.lit("")}
        )
    else:
        if other_type:
            options = options.where(F.col("far_type_rule").isin("", other_type))
        if subtype_only:
            options = options.where("subtype_rule != ''")

    contact_profiles = contacts.selectExpr(
        "id AS contact_id", "struct(contact_type, contact_sub_type) AS profile"
    )
    distinct_profiles = (
        contact_profiles.select("profile").distinct().selectExpr("profile", "profile.*")
    )
    matched = _expand_matching_rules(distinct_profiles).join(
        options, ["type_rule", "subtype_rule"]
    )
    if prefer:
        matched = matched.selectExpr(
            "*", "count(label) OVER (PARTITION BY profile, label) AS namesakes"
        ).where((F.col("namesakes") <= 1) | (F.col("direction") == prefer))
    position_sql = "row_number() OVER (PARTITION BY profile ORDER BY lower(label), relationship_type_id, direction)"
    ranked = matched.selectExpr(
        "profile",
        "relationship_type_id",
        "direction",
        "label",
        f"{position_sql} AS position",
    )
    return contact_profiles.join(stage_as_table(ranked).frame, "profile").drop(
        "profile"
    )


def get_eligible_targets(contacts: DataFrame, types: DataFrame) -> DataFrame:
    """Return the non-deleted contacts that are valid targets for each relationship type and direction.

    `is_exact` is true if the relationship type requires this contact type and false if it accepts any.
    """
    target_rules = _expand_type_directions(types, "label").selectExpr(
        "relationship_type_id",
        "reverse(direction) AS direction",
        "type_rule",
        "subtype_rule",
    )
    return (
        _expand_matching_rules(contacts.where("NOT is_deleted"))
        .join(target_rules, ["type_rule", "subtype_rule"])
        .selectExpr(
            "relationship_type_id",
            "direction",
            "id AS contact_id",
            "type_rule != '' AS is_exact",
        )
    )


def check_rules(relationships: DataFrame, tables: Tables) -> DataFrame:
    """Add `is_valid`: the type and both contacts exist, deleted or not, and the type's rules are met."""
    return with_type_and_endpoints(relationships, tables).selectExpr(
        *relationships.columns, f"{meets_rules_sql()} AS is_valid"
    )


def meets_rules_sql(prefix: str = "") -> str:
    """Build the SQL predicate used by `check_rules`.

    It references the columns added by `with_type_and_endpoints`, optionally qualified by `prefix`.
    """
    not_null_checks = (
        f"{prefix}{column} IS NOT NULL" for column in ("_type", "_a", "_b")
    )
    return " AND ".join(
        [
            *not_null_checks,
            *(f"NOT {_violates_rule_sql(rule, prefix)}" for rule in _RULE_COLUMNS),
        ]
    )


def with_type_and_endpoints(relationships: DataFrame, tables: Tables) -> DataFrame:
    """Add the type's rules as `_type` and the endpoints' types and subtypes as `_a` and `_b`, each null if missing."""
    types = tables.relationship_type.selectExpr(
        "id AS relationship_type_id", f"struct({', '.join(_RULE_COLUMNS)}) AS _type"
    )
    endpoints = tables.contact.selectExpr(
        "id", "struct(contact_type, contact_sub_type)"
    )
    return (
        relationships.join(types, "relationship_type_id", "left")
        .join(endpoints.toDF("contact_id_a", "_a"), "contact_id_a", "left")
        .join(endpoints.toDF("contact_id_b", "_b"), "contact_id_b", "left")
    )


def find_rule_violations(relationships: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per relationship and violated `rule`, with the `expected` value.

    A missing relationship type is reported as 'unknown_type'.
    """
    checks = ", ".join(
        f"'{rule}', _type.{rule}, {_violates_rule_sql(rule)}" for rule in _RULE_COLUMNS
    )
    return (
        with_type_and_endpoints(relationships, tables)
        .selectExpr(
            "id AS relationship_id",
            f"stack({len(_RULE_COLUMNS) + 1}, {checks}, 'unknown_type', NULL, _type IS NULL) AS (rule, expected, is_broken)",
        )
        .where("is_broken")
        .drop("is_broken")
    )


def force_permissions(relationships: DataFrame, types: DataFrame) -> DataFrame:
    """Set the edit permission flags that each row's type always grants. `was_forced` is true if any changed."""
    settings = types.selectExpr("id AS relationship_type_id", *FORCED_FLAGS.values())
    overrides = {
        flag: F.expr(f"if({setting}, true, {flag})")
        for flag, setting in FORCED_FLAGS.items()
    }
    changed_sql = " OR ".join(
        f"{setting} IS TRUE AND {flag} IS NOT TRUE"
        for flag, setting in FORCED_FLAGS.items()
    )
    return (
        relationships.join(settings, "relationship_type_id", "left")
        .withColumns({**overrides, "was_forced": F.expr(changed_sql)})
        .select(*relationships.columns, "was_forced")
    )


def _expand_type_directions(types: DataFrame, text: str) -> DataFrame:
    """Unpivot each type into one row per direction, with the rules for that direction's source endpoint."""
    if text not in ("label", "name"):
        raise ValueError(f"text must be 'label' or 'name', not {text!r}")
    stack_args = ", ".join(
        f"'{source}_{target}', {text}_{source}_{target}, coalesce(contact_type_{source}, ''), "
        f"coalesce(contact_sub_type_{source}, ''), coalesce(contact_type_{target}, '')"
        for source, target in ("ab", "ba")
    )
    return types.selectExpr(
        "id AS relationship_type_id",
        f"stack(2, {stack_args}) AS (direction, label, type_rule, subtype_rule, far_type_rule)",
    )


def _expand_matching_rules(contacts: DataFrame) -> DataFrame:
    """Explode each contact into one row per pair of rules it satisfies, so rule matching becomes an equi-join."""
    return contacts.selectExpr(
        "*", "explode(array_distinct(array('', contact_type))) AS type_rule"
    ).selectExpr(
        "*",
        "explode(array_union(array(''), coalesce(contact_sub_type, array()))) AS subtype_rule",
    )


def _violates_rule_sql(rule: str, prefix: str = "") -> str:
    attribute, endpoint = rule.rsplit("_", 1)
    actual = f"{prefix}_{endpoint}.{attribute}"
    expected = f"{prefix}_type.{rule}"
    match_sql = (
        f"{actual} = {expected}"
        if attribute == "contact_type"
        else f"array_contains({actual}, {expected})"
    )
    return f"(coalesce({expected}, '') != '' AND ({match_sql}) IS NOT TRUE)"
