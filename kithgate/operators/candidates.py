"""Filter contact lists down to the contacts that a user can access."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.dates import has_status
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.rights import get_user_rights
from kithgate.plans.routes import find_short_routes
from kithgate.sources.tables import Tables


def build_allow_lists(candidates: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return the total count, `permitted` count and sorted permitted ids for each list of distinct candidates."""
    return (
        policy.decide(candidates)
        .groupBy("batch_id", "user_id", "action")
        .agg(
            F.expr("count(contact_id) AS candidates"),
            F.expr("count_if(allowed) AS permitted"),
            F.expr(
                "array_join(sort_array(collect_list(if(allowed, contact_id, NULL))), ',') AS permitted_ids"
            ),
        )
    )


def related_candidates(candidates: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return the (`user_id`, `contact_id`) candidates one or two edit grants from the user, with their `degree`.

    The contact and any intermediate contact must be non-deleted, unless the user has access_deleted.
    No other right is considered.
    """
    tables = policy.tables
    contacts = tables.contact.selectExpr(
        "id AS contact_id", "is_deleted IS FALSE AS is_undeleted"
    )
    pairs = (
        candidates.select("user_id", "contact_id")
        .distinct()
        .join(
            get_user_rights(tables.capability).select("user_id", "access_deleted"),
            "user_id",
        )
    )
    edges = (
        policy.graph.where("can_edit")
        .select("source_id", "target_id")
        .join(contacts.withColumnRenamed("contact_id", "target_id"), "target_id")
    )
    routes = find_short_routes(
        pairs, "user_id", "contact_id", edges, edges, "is_undeleted OR access_deleted"
    )
    return routes.groupBy("user_id", "contact_id").agg(F.expr("min(hops) AS degree"))


def employer_and_household_rule(contacts: DataFrame) -> DataFrame:
    """Build an access rule that lets users see their employer and the households they head, without grants."""
    return contacts.selectExpr(
        "stack(2, id, employer_id, primary_contact_id, id) AS (user_id, contact_id)"
    ).dropna()


def extend_rule_with_grants(
    rule: DataFrame, users: DataFrame, policy: AccessPolicy, action: str = "view"
) -> DataFrame:
    """Return the contacts that distinct `users` can access through an existing rule, grants, or both.

    `rule` lists the allowed (`user_id`, `contact_id`) pairs, which do not start grant chains. Deleted
    contacts require access_deleted.
    """
    user_rights = policy.rights.where(F.col("action") == action).join(
        users.select("user_id"), "user_id", "left_semi"
    )
    return (
        rule.selectExpr("user_id", "contact_id", "true AS is_rule")
        .union(policy.reached(user_rights).selectExpr("user_id", "contact_id", "false"))
        .join(user_rights, "user_id")
        .join(
            policy.tables.contact.selectExpr("id AS contact_id", "is_deleted"),
            "contact_id",
        )
        .where("on_deleted OR NOT is_deleted")
        .groupBy("user_id", "contact_id")
        .agg(
            F.expr("bool_or(is_rule) AS by_rule"),
            F.expr("bool_or(NOT is_rule) AS by_grant"),
        )
    )


def permissioned_contacts(
    users: DataFrame,
    tables: Tables,
    as_of: date,
    *,
    contact_type: str | None = None,
    relationship_type_id: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return the non-deleted B endpoints of each user's current relationships with is_permission_a_b set.

    `contact_type` filters on the relationship type's rule for B, not on the contact itself. `name` is a
    literal, case-insensitive substring of the sort name.
    """
    relationships = tables.contact_relationship.where(
        has_status("current", as_of)
    ).where("is_permission_a_b")
    contacts = tables.contact.where("NOT is_deleted").selectExpr(
        "id AS contact_id", "sort_name"
    )
    if relationship_type_id is not None:
        relationships = relationships.where(
            F.col("relationship_type_id") == relationship_type_id
        )
    if contact_type is not None:
        types = tables.relationship_type.where(F.col("contact_type_b") == contact_type)
        relationships = relationships.join(
            types.selectExpr("id AS relationship_type_id"), "relationship_type_id"
        )
    if name:
        contacts = contacts.where(F.lower("sort_name").contains(F.lower(F.lit(name))))
    return (
        relationships.selectExpr(
            "contact_id_a AS user_id", "contact_id_b AS contact_id"
        )
        .join(users, "user_id", "left_semi")
        .distinct()
        .join(contacts, "contact_id")
        .select("user_id", "contact_id", "sort_name")
    )
