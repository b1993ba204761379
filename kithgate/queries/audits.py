"""Queries for system-wide access audits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kithgate.operators import access_audits, legacy_access, merging, revocation
from kithgate.operators.feeds import access_requests, get_list_candidates
from kithgate.operators.policy import AccessPolicy
from kithgate.queries.common import DEFAULT_AS_OF, load_policy
from kithgate.sources.tables import Tables

QUARTER = timedelta(days=92)


def legacy_access_audit(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report mismatches between legacy and policy decisions, with the rules each applied."""
    policy = load_policy(spark, source, as_of)
    return legacy_access.compare_with_policy(
        access_requests(policy.tables.user_request), policy
    )


def legacy_list_audit(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the contacts that legacy candidate lists wrongly allow or deny under the default setting, with reasons."""
    policy = load_policy(spark, source, as_of)
    return legacy_access.compare_lists_with_policy(
        get_list_candidates(policy.tables.user_request), policy
    )


def legacy_edit_leaks(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the contacts that users can edit only because the legacy cache treats view-only grants as edit grants."""
    return legacy_access.edits_through_view_grants(
        load_policy(spark, source, as_of, cascade=True)
    )


def contact_exposure(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the users who may view and edit each contact, with cascading enabled."""
    return access_audits.contact_exposure(
        load_policy(spark, source, as_of, cascade=True)
    )


def access_outlook(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the access users will have gained or lost one quarter after `as_of`, as relationships start and end."""
    tables = Tables.from_folder(spark, source)
    return access_audits.access_outlook(
        tables.capability, tables, as_of, as_of + QUARTER
    )


def access_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return the date ranges in which each user can reach each contact within two hops."""
    tables = Tables.from_folder(spark, source)
    return access_audits.access_periods(tables.capability, tables)


def access_at_request_time(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each logged request's decision on its request date with the current decision."""
    policy = load_policy(spark, source, as_of)
    return access_audits.compare_past_and_current_decisions(
        policy.tables.user_request, policy
    )


def revocation_impact(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the access that would be lost if a single granting relationship were disabled."""
    tables = Tables.from_folder(spark, source)
    return revocation.compute_revocation_impact(tables.capability, tables, as_of)


def merge_access_changes(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the access users would gain or lose from the pending contact merges."""
    tables = Tables.from_folder(spark, source)
    survivors = merging.find_survivors(tables.user_request, tables.contact)
    merged = merging.relationships_after(
        merging.merge_relationships(tables, survivors), tables.contact_relationship
    )
    policy_before = AccessPolicy(tables, as_of)
    policy_after = AccessPolicy(tables.replacing(contact_relationship=merged), as_of)
    return access_audits.access_changes_by_merge(
        tables.capability, policy_before, policy_after, survivors
    )


def grant_cycles(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the sets of mutually reachable contacts (strongly connected components)."""
    return access_audits.find_grant_cycles(Tables.from_folder(spark, source), as_of)


def access_islands(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the groups of contacts with no grants between groups (weakly connected components)."""
    return access_audits.access_islands(Tables.from_folder(spark, source), as_of)


def approx_reach_sizes(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the number of contacts reachable from each contact with cascading enabled."""
    return access_audits.estimate_reach_sizes(load_policy(spark, source, as_of))
