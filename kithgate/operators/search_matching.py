"""Match a batch of searches against the contacts visible to their viewers, without a cross join.

Contacts are represented by terms, as in an inverted index. Each search finds candidates with an equi-join on the
term of its most selective criterion, then filters them by its remaining criteria.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.operators.criteria_matching import match_criteria
from kithgate.operators.filters import lookup
from kithgate.operators.name_index import GRAM_LENGTH, NameIndex
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.reach import find_relay_hubs
from kithgate.plans.joins import FanOutJoin, skew_join, union_all
from kithgate.plans.staging import stage_as_table

# Ordered from most to least selective.
CRITERIA = ("in_group", "fragment", "tag", "of_type")

# A name has about this many substrings, so indexing on the fly pays off only for a scope with more name searches.
NAME_SEARCH_THRESHOLD = 16

# Searches with the same scope run over the same contacts: a viewer's own, those reached through one hub, or all
# contacts if both IDs are null. `is_deleted` is true only for searches by users who may access deleted contacts.
_SCOPE_KEYS = ["viewer_id", "hub_id", "is_deleted"]

# Criteria that can be evaluated on the contact row alone. Group membership is always resolved by lookup instead.
_PREDICATES = {
    "fragment": "contains(sort_key, fragment)",
    "tag": "array_contains(tags, tag)",
    "of_type": "contact_type = of_type",
}

_MATCHES_ALL = " AND ".join(
    f"({name} IS NULL OR {predicate})" for name, predicate in _PREDICATES.items()
)
_MATCHES_ANY = " OR ".join(
    [*_PREDICATES.values(), f"coalesce({', '.join(_PREDICATES)}) IS NULL"]
)

# An OR search probes the index once per criterion. A contact is kept only for the first criterion it meets,
# which prevents duplicate matches and avoids a shuffle to deduplicate them.
_FIRST_MATCHED_CRITERION = f"""CASE {" ".join(f"WHEN {predicate} THEN '{name}'" for name, predicate in _PREDICATES.items())} ELSE 'in_group' END"""


def find_matches(
    searches: DataFrame,
    policy: AccessPolicy,
    contact_filter: Column | str,
    members: DataFrame | None = None,
    name_index: NameIndex | None = None,
) -> DataFrame:
    """Return one row per `search_id` and matching `contact_id`, with the `sort_name` and its lowercase `sort_key`."""
    restrict_to_group = members is not None
    scoped_searches, visible_contacts, may_overlap = _expand_to_scopes(searches, policy)
    probes = stage_as_table(
        _build_probes(scoped_searches, restrict_to_group, name_index)
    ).frame
    contacts = _get_contacts_in_scope(
        probes, visible_contacts, policy.tables.contact.where(contact_filter)
    )
    if not restrict_to_group:
        added_members = policy.tables.group_contact.where("status = 'Added'")
        members = lookup(added_members, probes.selectExpr("in_group AS group_id"))
    postings_by_field = {
        "group": members.selectExpr("contact_id", "string(group_id) AS term").distinct()
    }
    if name_index:
        grams = probes.where("field = 'gram'").selectExpr("term AS gram")
        postings_by_field["gram"] = lookup(
            name_index.postings, grams
        ).withColumnRenamed("gram", "term")
    posting_terms = [
        contacts.where(f"array_contains(indexes.field, '{field}')")
        .join(postings, "contact_id")
        .selectExpr("*", f"'{field}' AS field")
        for field, postings in postings_by_field.items()
    ]
    # Pack the join keys into a struct so that null scope columns compare as equal.
    join_keys = [*_SCOPE_KEYS, "field", "width", "term"]
    terms, probes = (
        df.withColumn("entry", F.struct(*join_keys)).drop(*join_keys)
        for df in (
            union_all([_extract_contact_terms(contacts), *posting_terms]),
            probes,
        )
    )
    any_predicate = (
        _MATCHES_ANY
        if restrict_to_group
        else f"criterion IS NULL OR criterion = {_FIRST_MATCHED_CRITERION}"
    )
    matches = (
        FanOutJoin(probes, ["entry"])
        .join(terms)
        .where(f"if(needs_any, {any_predicate}, {_MATCHES_ALL})")
    )
    output_columns = ["search_id", "contact_id", "sort_name", "sort_key"]
    if not may_overlap:
        return matches.select(*output_columns)
    # Unrestricted searches have a single scope, so their large result sets can skip the deduplication shuffle.
    is_restricted = F.expr("coalesce(entry.viewer_id, entry.hub_id) IS NOT NULL")
    return (
        matches.where(~is_restricted)
        .select(*output_columns)
        .union(matches.where(is_restricted).select(*output_columns).distinct())
    )


def find_by_criteria(searches: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Like `find_matches`, but for searches that each have their own nested `criteria`."""
    scoped_searches, visible_contacts, may_overlap = _expand_to_scopes(searches, policy)
    contacts = policy.tables.contact.selectExpr(
        "id AS contact_id", "is_deleted", "sort_name"
    )
    scoped_searches, visible_contacts = (
        df.withColumn("scope", F.struct(*_SCOPE_KEYS))
        for df in (scoped_searches, union_all([visible_contacts, contacts]))
    )
    scopes = stage_as_table(visible_contacts.select("scope", "contact_id")).frame
    matches = match_criteria(scoped_searches, scopes, policy.tables)
    matches_with_names = (matches.distinct() if may_overlap else matches).join(
        contacts, "contact_id"
    )
    return matches_with_names.selectExpr(
        "search_id", "contact_id", "sort_name", "lower(sort_name) AS sort_key"
    )


def _expand_to_scopes(
    searches: DataFrame, policy: AccessPolicy
) -> tuple[DataFrame, DataFrame, bool]:
    """Return one row per search and scope, the contacts in restricted scopes, and whether scopes may overlap.

    A search is replicated for each hub its viewer reaches, so a hub's contacts are listed once rather than per viewer.
    """
    hubs = find_relay_hubs(policy.graph)
    user_contacts, user_hubs = policy.up_to_hubs(
        hubs, searches.selectExpr("viewer_id AS user_id", "'view' AS action")
    )
    user_contacts = user_contacts.selectExpr(
        "user_id AS viewer_id", "bigint(NULL) AS hub_id", "contact_id", "is_deleted"
    )
    if not hubs.rows:
        return searches.selectExpr("*", "bigint(NULL) AS hub_id"), user_contacts, False
    hub_searches = FanOutJoin(
        user_hubs.selectExpr("user_id AS viewer_id", "hub_id"), ["viewer_id"]
    ).join(searches)
    contacts = policy.tables.contact.selectExpr("id AS contact_id", "is_deleted")
    hub_contacts = (
        policy.beyond_hubs(user_hubs).drop("action").join(contacts, "contact_id")
    )
    return (
        union_all([searches, hub_searches.drop("viewer_id")]),
        union_all([user_contacts, hub_contacts]),
        True,
    )


def _build_probes(
    searches: DataFrame, restrict_to_group: bool, name_index: NameIndex | None
) -> DataFrame:
    """Build one index probe per search and lookup `criterion`, with that criterion's `field` and `term`."""
    if name_index:
        searches = skew_join(
            searches, name_index.rarest_grams(searches), ["fragment"], "left"
        )
        fragment_clause = "THEN array('gram', gram)"
    else:
        searches = skew_join(
            searches,
            searches.groupBy(*_SCOPE_KEYS).agg(F.expr("count(fragment) AS by_name")),
            _SCOPE_KEYS,
        )
        fragment_clause = f"AND by_name > {NAME_SEARCH_THRESHOLD} THEN array('name', left(fragment, {GRAM_LENGTH}))"
    used_criteria = ", ".join(
        f"if({name} IS NULL, NULL, '{name}')" for name in CRITERIA
    )
    probe_expr = f"""
        CASE WHEN criterion = 'in_group' THEN array('group', string(in_group))
             WHEN criterion = 'fragment' {fragment_clause}
             WHEN criterion = 'tag' THEN array('tag', tag)
             WHEN criterion = 'of_type' THEN array('type', of_type)
             ELSE array('anyone', '')
        END AS probe"""
    return (
        searches.selectExpr("*", f"array_compact(array({used_criteria})) AS used")
        .selectExpr(
            "*",
            f"explode_outer(if(needs_any AND NOT {restrict_to_group}, used, slice(used, 1, 1))) AS criterion",
        )
        .selectExpr(
            "search_id", *_SCOPE_KEYS, *CRITERIA, "needs_any", "criterion", probe_expr
        )
        .selectExpr(
            "* EXCEPT (probe)",
            "probe[0] AS field",
            "probe[1] AS term",
            "if(field = 'name', length(term), NULL) AS width",
        )
    )


def _get_contacts_in_scope(
    probes: DataFrame, visible_contacts: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the contacts in each searched scope, with the small set of `indexes` that the scope's probes need."""
    contacts = contacts.selectExpr(
        "id AS contact_id", "is_deleted", "sort_name", "tags", "contact_type"
    )
    restricted = visible_contacts.drop("is_deleted").join(contacts, "contact_id")
    indexes = probes.groupBy(*_SCOPE_KEYS).agg(
        F.expr("collect_set(struct(field, width)) AS indexes")
    )
    scoped_contacts = skew_join(union_all([contacts, restricted]), indexes, _SCOPE_KEYS)
    return stage_as_table(
        scoped_contacts.selectExpr("*", "lower(sort_name) AS sort_key")
    ).frame


def _extract_contact_terms(contacts: DataFrame) -> DataFrame:
    """Extract the distinct terms from each contact row: one per tag, one per name substring, and one per other field."""
    term_count_expr = "CASE field WHEN 'tag' THEN size(tags) WHEN 'name' THEN length(sort_key) - width + 1 END"
    term_expr = """
        CASE field WHEN 'name' THEN substring(sort_key, place, width)
                   WHEN 'tag' THEN get(tags, place - 1)
                   WHEN 'type' THEN contact_type
                   WHEN 'anyone' THEN ''
        END AS term"""
    first_position_expr = "CASE field WHEN 'name' THEN locate(term, sort_key) WHEN 'tag' THEN array_position(tags, term) END"
    return (
        contacts.selectExpr("*", "inline(indexes)")
        .where("field != 'group'")
        .selectExpr(
            "*", f"explode(sequence(1, greatest({term_count_expr}, 1))) AS place"
        )
        .selectExpr("*", term_expr)
        .where(f"place = coalesce({first_position_expr}, 1)")
    )
