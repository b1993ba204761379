"""Resolve group membership, including saved searches and nested groups.

A smart group is defined by its `saved_search`, a form with four fields. If the table has a `saved_criteria` column, a
group may store arbitrary nested criteria there (see `functions.criteria`), which take precedence over the form.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.functions import criteria
from kithgate.operators.criteria_matching import match_criteria
from kithgate.operators.filters import lookup, exclude_deleted_contacts
from kithgate.operators.groups import (
    GROUP_CONTACT_KEYS,
    get_active_groups,
    get_stored_statuses,
)
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage, stage_as_table
from kithgate.plans.traversal import find_shortest_paths
from kithgate.sources.tables import Tables

_CRITERIA_COLUMN = "saved_criteria"

# Saved searches and contacts are both encoded as `field:value` terms. The terms are ordered from most to
# least selective, because an AND search uses its first term as the join key.
_SEARCH_TERMS = """array_compact(array(
    'city:' || lower(nullif(saved_search.city, '')),
    'tag:' || nullif(saved_search.tag, ''),
    'subtype:' || nullif(saved_search.contact_sub_type, ''),
    'type:' || nullif(saved_search.contact_type, '')
))"""

_CONTACT_TERMS = """array_distinct(array_compact(flatten(array_compact(array(
    transform(addresses, address -> if(address.is_primary, 'city:' || lower(address.city), NULL)),
    transform(tags, tag -> 'tag:' || tag),
    transform(contact_sub_type, subtype -> 'subtype:' || subtype),
    array('type:' || contact_type, 'anyone')
)))))"""

_MATCHES_SEARCH = "if(needs_all, size(array_except(wanted, terms)) = 0, arrays_overlap(wanted, terms))"


def effective_members(tables: Tables) -> DataFrame:
    """Return the non-deleted members of active groups, with their `origin`: 'added', 'search' or 'both'.

    A contact matching a smart group's saved search is a member unless its stored status is 'Removed'. Searches
    are equi-joined to contacts on terms, so only an unfiltered search is evaluated against every contact.
    """
    probes = _get_saved_searches(tables).selectExpr(
        "*", "explode(if(needs_all, slice(wanted, 1, 1), wanted)) AS term"
    )
    matched = (
        _get_contact_terms(tables)
        .selectExpr("*", "explode(terms) AS term")
        .join(probes, "term")
        .where(_MATCHES_SEARCH)
        .select(*GROUP_CONTACT_KEYS)
    )
    if _CRITERIA_COLUMN in tables.contact_group.columns:
        matched = matched.union(_match_saved_criteria(tables))
    stored = (
        exclude_deleted_contacts(
            tables.group_contact.where("status IN ('Added', 'Removed')"), tables.contact
        )
        .join(get_active_groups(tables.contact_group), "group_id", "left_semi")
        .selectExpr(*GROUP_CONTACT_KEYS, "false", "status")
    )
    return (
        matched.selectExpr("*", "true AS is_match", "NULL AS status")
        .union(stored)
        .groupBy(*GROUP_CONTACT_KEYS)
        .agg(
            F.expr("bool_or(is_match) AS is_match"),
            F.expr("bool_or(status <=> 'Added') AS is_added"),
            F.expr("bool_or(status <=> 'Removed') AS opted_out"),
        )
        .where("is_added OR NOT opted_out")
        .selectExpr(
            *GROUP_CONTACT_KEYS,
            "CASE WHEN NOT is_added THEN 'search' WHEN is_match THEN 'both' ELSE 'added' END AS origin",
        )
    )


def check_membership(pairs: DataFrame, tables: Tables) -> DataFrame:
    """Add `is_member` to (`group_id`, `contact_id`) pairs, without computing any group's full membership."""
    groups = get_active_groups(tables.contact_group).selectExpr(
        "group_id", "true AS is_open"
    )
    candidates = pairs
    match_condition = _MATCHES_SEARCH
    if _CRITERIA_COLUMN in tables.contact_group.columns:
        criteria_matches = _match_saved_criteria(
            tables, pairs.select(*GROUP_CONTACT_KEYS).distinct()
        ).selectExpr("*", "true AS meets_criteria")
        candidates = skew_join(pairs, criteria_matches, GROUP_CONTACT_KEYS, "left")
        match_condition = f"(meets_criteria OR {_MATCHES_SEARCH})"
    is_member = f"""(
        group_id > 0 AND contact_id > 0 AND is_open AND terms IS NOT NULL
        AND (stored_status = 'Added' OR NOT stored_status <=> 'Removed' AND {match_condition})
    ) IS TRUE AS is_member"""
    stored = get_stored_statuses(
        tables.group_contact, pairs.select(*GROUP_CONTACT_KEYS)
    ).selectExpr(*GROUP_CONTACT_KEYS, "status AS stored_status")
    return (
        skew_join(candidates, stored, GROUP_CONTACT_KEYS, "left")
        .join(groups, "group_id", "left")
        .join(_get_saved_searches(tables), "group_id", "left")
        .join(_get_contact_terms(tables), "contact_id", "left")
        .selectExpr(*pairs.columns, is_member)
    )


def saved_search_criteria() -> Column:
    """Convert a group's `saved_search` to criteria that can be stored or combined with other criteria."""
    form = F.col("saved_search")
    field_mapping = {
        "contact_type": "contact_type",
        "contact_sub_type": "contact_sub_type",
        "tag": "tags",
    }
    predicates = [
        (form[key], criteria.equals(field, form[key], exact=True))
        for key, field in field_mapping.items()
    ]
    city_predicate = criteria.equals("addresses.primary.city", form["city"])
    return F.when(
        form.isNotNull(),
        criteria.of_form(
            form["operator"] == "OR", *predicates, (form["city"], city_predicate)
        ),
    )


def group_ancestors(groups: DataFrame) -> DataFrame:
    """Pair each `group_id` with itself and every existing ancestor as `ancestor_id`.

    `depth` counts the parent links, and `path` lists the ids from group to ancestor. Traversal terminates on cycles.
    """
    parent_edges = groups.selectExpr("id AS source_id", "parent_id AS target_id").join(
        groups.selectExpr("id AS target_id"), "target_id", "left_semi"
    )
    initial_paths = groups.selectExpr("id AS group_id", "array(id) AS path")
    return find_shortest_paths(
        initial_paths, stage(parent_edges), ["group_id"]
    ).withColumnRenamed("node", "ancestor_id")


def get_subtree_members(groups: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct effective members of each given `group_id` and all its descendants.

    `via_group_id` is the group itself if it has the member, and otherwise the lowest descendant id that does.
    """
    descendants = group_ancestors(tables.contact_group).selectExpr(
        "ancestor_id AS group_id", "group_id AS via_group_id"
    )
    return (
        effective_members(tables)
        .withColumnRenamed("group_id", "via_group_id")
        .join(lookup(descendants, groups), "via_group_id")
        .groupBy(*GROUP_CONTACT_KEYS)
        .agg(
            F.expr(
                "if(bool_or(via_group_id = group_id), group_id, min(via_group_id)) AS via_group_id"
            )
        )
    )


def roll_up_members(tables: Tables) -> DataFrame:
    """Roll up each group's non-deleted 'Added' contacts so they are also members of all its ancestors.

    Each row has the nearest group the contact directly belongs to, `via_group_id`, and the `depth` and `path` to it.
    """
    # Ranking an ancestor's descendants first lets the large aggregation keep just one integer per member.
    ranked = group_ancestors(tables.contact_group).selectExpr(
        "ancestor_id AS group_id",
        "group_id AS via_group_id",
        "depth",
        "array_join(reverse(path), '>') AS path",
        "row_number() OVER (PARTITION BY ancestor_id ORDER BY depth, group_id) AS nearness",
    )
    paths = stage_as_table(ranked).frame
    nearest = (
        exclude_deleted_contacts(
            tables.group_contact.where("status = 'Added'"), tables.contact
        )
        .selectExpr("group_id AS via_group_id", "contact_id")
        .join(paths, "via_group_id")
        .groupBy(*GROUP_CONTACT_KEYS)
        .agg(F.expr("min(nearness) AS nearness"))
    )
    return nearest.join(paths, ["group_id", "nearness"]).select(
        *GROUP_CONTACT_KEYS, "depth", "via_group_id", "path"
    )


def _match_saved_criteria(tables: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """Return the non-deleted contacts that match each smart group's criteria, optionally limited to distinct `pairs`."""
    groups = get_active_groups(tables.contact_group).where(
        f"saved_search_id IS NOT NULL AND {_CRITERIA_COLUMN} IS NOT NULL"
    )
    scope = "0 AS scope" if pairs is None else "group_id AS scope"
    searches = groups.selectExpr(
        "group_id AS search_id", scope, f"{_CRITERIA_COLUMN} AS criteria"
    )
    contacts = (
        _get_contact_terms(tables)
        if pairs is None
        else exclude_deleted_contacts(pairs, tables.contact)
    )
    return match_criteria(
        searches, contacts.selectExpr(scope, "contact_id"), tables
    ).toDF(*GROUP_CONTACT_KEYS)


def _get_saved_searches(tables: Tables) -> DataFrame:
    return (
        get_active_groups(tables.contact_group)
        .where(
            f"{_CRITERIA_COLUMN} IS NULL"
            if _CRITERIA_COLUMN in tables.contact_group.columns
            else "true"
        )
        .where("saved_search_id IS NOT NULL AND saved_search IS NOT NULL")
        .selectExpr(
            "group_id",
            f"if(size({_SEARCH_TERMS}) = 0, array('anyone'), {_SEARCH_TERMS}) AS wanted",
            "NOT saved_search.operator <=> 'OR' AS needs_all",
        )
    )


def _get_contact_terms(tables: Tables) -> DataFrame:
    return tables.contact.where("NOT is_deleted").selectExpr(
        "id AS contact_id", f"{_CONTACT_TERMS} AS terms"
    )
