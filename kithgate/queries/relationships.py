"""Queries for listing and validating relationships."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgate.functions.dates import status_label
from kithgate.operators import (
    duplicates,
    filters,
    integrity,
    listing,
    secured_listing,
    type_rules,
)
from kithgate.operators.feeds import distinct_requests
from kithgate.queries.common import DEFAULT_AS_OF, load_policy
from kithgate.sources.schemas import ENDPOINT_AND_TYPE_COLUMNS
from kithgate.sources.tables import Tables


def list_relationships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List each relationship in both directions, with the related contact, label and status."""
    relationships = listing.list_relationships(
        Tables.from_folder(spark, source), "sort_name AS other_name"
    )
    status = status_label(as_of).alias("status")
    return relationships.select(
        "contact_id",
        "relationship_id",
        "other_id",
        "other_name",
        "rtype",
        "relation",
        status,
    )


def relationship_directory(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List current relationships with the related contact's primary address, email and phone."""
    return listing.directory(Tables.from_folder(spark, source), as_of)


def count_relationships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each contact's relationships for each status filter."""
    return listing.count_relationships(Tables.from_folder(spark, source), as_of)


def filter_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return relationships to organisations where either endpoint is the contact in a 'list' request."""
    tables = Tables.from_folder(spark, source)
    org_types = tables.relationship_type.where("contact_type_b = 'Organization'")
    org_relationships = filters.lookup(
        tables.contact_relationship, org_types.selectExpr("id AS relationship_type_id")
    )
    matched = filters.filter_by_endpoint(
        org_relationships, tables.user_request.where("action = 'list'")
    )
    return matched.select("id", *ENDPOINT_AND_TYPE_COLUMNS, "matched_end")


def relationship_permission_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the permission that each listed relationship grants in each direction."""
    return listing.permission_summary(Tables.from_folder(spark, source))


def current_employers(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each contact's employer and whether it still matches the stored name and a relationship."""
    return listing.current_employers(Tables.from_folder(spark, source), as_of)


def relationship_pages(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested page of relationships for each 'list' request."""
    policy = load_policy(spark, source, as_of)
    requests = distinct_requests(
        policy.tables.user_request,
        ["list"],
        "user_id",
        "contact_id",
        "page",
        "page_size",
        "params.context",
    )
    return secured_listing.get_relationship_pages(requests, policy)


def relationship_actions(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the permitted actions on each of a contact's relationships for the users who listed that contact."""
    policy = load_policy(spark, source, as_of)
    pairs = (
        policy.tables.user_request.where("action = 'list'")
        .select("user_id", "contact_id")
        .distinct()
    )
    return secured_listing.relationship_actions(pairs, policy)


def applicable_relationship_types(spark: SparkSession, source: str) -> DataFrame:
    """Return the relationship types and directions available to each contact."""
    tables = Tables.from_folder(spark, source)
    return type_rules.get_applicable_types(tables.contact, tables.relationship_type)


def eligible_relationship_targets(spark: SparkSession, source: str) -> DataFrame:
    """Return the eligible target contacts for each relationship type and direction."""
    tables = Tables.from_folder(spark, source)
    return type_rules.get_eligible_targets(tables.contact, tables.relationship_type)


def dangling_references(spark: SparkSession, source: str) -> DataFrame:
    """Find relationships that reference a nonexistent contact, type or case."""
    return integrity.dangling_references(Tables.from_folder(spark, source))


def relationship_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find stored relationships that violate their type's rules."""
    tables = Tables.from_folder(spark, source)
    return type_rules.find_rule_violations(tables.contact_relationship, tables)


def duplicate_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Find stored relationships that duplicate an earlier one."""
    return duplicates.duplicate_relationships(
        Tables.from_folder(spark, source).contact_relationship
    )
