"""Per-viewer relationship listings with access control, pagination and permitted actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.dates import has_status
from kithgate.operators.filters import lookup
from kithgate.operators.listing import list_relationships
from kithgate.operators.policy import AccessPolicy
from kithgate.plans.joins import skew_join
from kithgate.plans.paging import paginate
from kithgate.plans.staging import stage_as_table

# Maps each list context to its status filter. Any other context defaults to current relationships.
_CONTEXT_STATUSES = {"all": "all", "past": "inactive"}

LISTED_COLUMNS = (
    "contact_id",
    "other_id",
    "other_name",
    "relationship_id",
    "relationship_type_id",
    "relation",
    "start_date",
    "end_date",
    "is_active",
    "case_id",
)

DEFAULT_SORT = ("relationship_type_id", "lower(other_name)")


def get_relationship_pages(
    requests: DataFrame,
    policy: AccessPolicy,
    sort_by: Sequence[str] = DEFAULT_SORT,
    descending: bool = False,
) -> DataFrame:
    """Return a page of relationships for each request (`user_id`, `contact_id`, `context`, `page`, `page_size`).

    Access is checked before counting and pagination, so pages are full and totals include only visible rows.
    `sort_by` holds SQL expressions over `LISTED_COLUMNS`. Ties are broken by relationship ID.
    """
    when_clauses = " ".join(
        f"WHEN '{context}' THEN '{status}'"
        for context, status in _CONTEXT_STATUSES.items()
    )
    authorized = _filter_authorized_requests(
        requests.selectExpr(
            "*", f"CASE context {when_clauses} ELSE 'current' END AS status"
        ),
        policy,
    )
    status_filter = F.coalesce(
        *(
            F.when(F.col("status") == status, has_status(status, policy.as_of))
            for status in (*_CONTEXT_STATUSES.values(), "current")
        )
    )
    keys = ["viewer_id", "contact_id", "status"]
    relationships = (
        skew_join(
            _get_visible_relationships(authorized, policy),
            authorized.select(*keys).distinct(),
            ["viewer_id", "contact_id"],
        )
        .where(status_filter)
        .selectExpr(
            *keys,
            f"struct({', '.join(sort_by)}) AS sort_key",
            "relationship_id",
            "other_id",
            "relation",
        )
    )
    pages = paginate(
        relationships, authorized, keys, ["sort_key", "relationship_id"], descending
    )
    return pages.select(
        "request_id", "relationship_id", "position", "other_id", "relation", "total"
    )


def relationship_actions(pairs: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return the permitted actions on each visible relationship for distinct (`user_id`, `contact_id`) pairs.

    Editing and deleting require the edit right on either contact. A case can be opened by users with
    access_all_cases and by contact B of any active relationship on that case.
    """
    tables = policy.tables
    authorized = _filter_authorized_requests(pairs, policy)
    relationships = stage_as_table(
        skew_join(
            authorized,
            _get_visible_relationships(authorized, policy),
            ["viewer_id", "contact_id"],
        )
        .withColumn("is_current", has_status("current", policy.as_of))
        .select(
            "user_id",
            "contact_id",
            "relationship_id",
            "other_id",
            "is_active",
            "is_current",
            "case_id",
        )
    ).frame
    edit_requests = relationships.selectExpr(
        "user_id",
        "explode(array(contact_id, other_id)) AS contact_id",
        "'edit' AS action",
    )
    editable = stage_as_table(
        policy.decide(edit_requests.distinct())
        .where("allowed")
        .select("user_id", "contact_id", "allowed")
    ).frame
    own_cases = (
        tables.contact_relationship.where("is_active AND case_id IS NOT NULL")
        .selectExpr("contact_id_b AS user_id", "case_id", "true AS is_own_case")
        .distinct()
    )
    return (
        skew_join(relationships, own_cases, ["user_id", "case_id"], "left")
        .join(
            editable.toDF("user_id", "contact_id", "edits_contact"),
            ["user_id", "contact_id"],
            "left",
        )
        .join(
            editable.toDF("user_id", "other_id", "edits_other"),
            ["user_id", "other_id"],
            "left",
        )
        .join(tables.capability.select("user_id", "access_all_cases"), "user_id")
        .selectExpr("*", "(edits_contact OR edits_other) IS TRUE AS can_edit")
        .selectExpr(
            "user_id",
            "contact_id",
            "relationship_id",
            "can_edit",
            "can_edit AND is_current AS can_disable",
            "can_edit AND is_active IS FALSE AS can_enable",
            "case_id IS NOT NULL AND (access_all_cases OR is_own_case) IS TRUE AS can_open_case",
        )
    )


def _filter_authorized_requests(requests: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Keep the requests whose user may view the requested contact. Unrestricted users share a null `viewer_id`."""
    return stage_as_table(
        policy.decide(requests.selectExpr("*", "'view' AS action"))
        .where("allowed")
        .join(policy.rights, ["user_id", "action"])
        .selectExpr(*requests.columns, "if(on_all, NULL, user_id) AS viewer_id")
    ).frame


def _get_visible_relationships(
    authorized: DataFrame, policy: AccessPolicy
) -> DataFrame:
    """Return the relationships visible to each viewer of a requested contact, once per `viewer_id`."""
    all_relationships = list_relationships(
        policy.tables, "sort_name AS other_name"
    ).selectExpr(*LISTED_COLUMNS)
    relationships = stage_as_table(
        lookup(all_relationships, authorized.select("contact_id"))
    ).frame
    restricted_requests = (
        authorized.where("viewer_id IS NOT NULL")
        .selectExpr("user_id", "contact_id AS anchor_id")
        .distinct()
    )
    links = relationships.selectExpr(
        "contact_id AS anchor_id", "other_id AS contact_id"
    )
    viewable = policy.viewable_neighbours(restricted_requests, links).selectExpr(
        "user_id AS viewer_id", "anchor_id AS contact_id", "contact_id AS other_id"
    )
    unrestricted = lookup(
        relationships, authorized.where("viewer_id IS NULL").select("contact_id")
    )
    return relationships.join(viewable, ["contact_id", "other_id"]).unionByName(
        unrestricted, allowMissingColumns=True
    )
