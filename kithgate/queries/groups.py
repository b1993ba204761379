"""Queries for groups, group members and subscription history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgate.jobs import groups as jobs
from kithgate.operators import group_estimates, group_members, groups, subscriptions
from kithgate.operators.feeds import distinct_requests
from kithgate.queries.common import DEFAULT_AS_OF, create_temp_store
from kithgate.sources.tables import Tables


def bulk_add_to_groups(spark: SparkSession, source: str) -> DataFrame:
    """Count the 'group_add' requests that change a status, per batch and group."""
    requests = Tables.from_folder(spark, source).user_request
    return jobs.add_to_groups(create_temp_store(spark, source), requests)


def bulk_remove_from_groups(spark: SparkSession, source: str) -> DataFrame:
    """Count the 'group_remove' requests that remove a member, per batch and group."""
    requests = Tables.from_folder(spark, source).user_request
    return jobs.remove_from_groups(create_temp_store(spark, source), requests)


def save_group_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the history rows appended by the 'group_save' requests."""
    requests = Tables.from_folder(spark, source).user_request
    return jobs.save_group_statuses(create_temp_store(spark, source), requests)


def sync_contact_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the changes that sync each contact's groups with their latest submission."""
    requests = Tables.from_folder(spark, source).user_request
    return jobs.sync_contact_groups(create_temp_store(spark, source), requests)


def replay_group_requests(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Replay group requests of all types in submission order and return the resulting history rows."""
    requests = Tables.from_folder(spark, source).user_request
    return jobs.replay_group_requests(create_temp_store(spark, source), requests, as_of)


def list_contact_groups(spark: SparkSession, source: str) -> DataFrame:
    """List each contact's active groups, regardless of subscription status, ranked by group name."""
    return groups.list_groups(Tables.from_folder(spark, source))


def contact_group_details(spark: SparkSession, source: str) -> DataFrame:
    """Return when and how each contact joined, left or became pending in each group."""
    return groups.get_group_details(Tables.from_folder(spark, source))


def contact_group_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each contact's group count and first three groups by title."""
    ordinals = ("first", "second", "third")
    group_id_exprs = [
        f"get(group_ids, {index}) AS {ordinal}_group_id"
        for index, ordinal in enumerate(ordinals)
    ]
    summary = groups.summarize_groups(Tables.from_folder(spark, source), len(ordinals))
    return summary.selectExpr("contact_id", "group_count", *group_id_exprs)


def email_subscription_details(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscription status with the latest change made by email, as evidence of consent."""
    return groups.get_subscription_details(Tables.from_folder(spark, source), "Email")


def effective_group_members(spark: SparkSession, source: str) -> DataFrame:
    """Return each group's effective members: those added manually or by saved search, excluding opt-outs."""
    return jobs.refresh_group_members(create_temp_store(spark, source))


def criteria_group_members(spark: SparkSession, source: str) -> DataFrame:
    """Return the same members as `effective_group_members`, after converting saved searches to nested criteria."""
    store = create_temp_store(spark, source)
    jobs.convert_saved_searches(store)
    return jobs.refresh_group_members(store)


def group_membership_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the contact in each add or remove request is currently a member of the group."""
    tables = Tables.from_folder(spark, source)
    requests = distinct_requests(
        tables.user_request, ["group_add", "group_remove"], "group_id", "contact_id"
    )
    return group_members.check_membership(requests, tables).select(
        "request_id", "is_member"
    )


def roll_up_group_members(spark: SparkSession, source: str) -> DataFrame:
    """Return each group's members, including members of its descendant groups."""
    return group_members.roll_up_members(Tables.from_folder(spark, source))


def group_state_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find (group, contact) pairs whose stored status does not match the subscription history."""
    return subscriptions.find_state_drift(Tables.from_folder(spark, source))


def month_end_group_sizes(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, years: int = 3
) -> DataFrame:
    """Return each group's size and members gained and lost for each complete month in the last `years` years."""
    first_month = date(as_of.year - years, as_of.month, 1)
    return subscriptions.compute_month_end_sizes(
        Tables.from_folder(spark, source), first_month, 12 * years
    )


def mailings_without_consent(spark: SparkSession, source: str) -> DataFrame:
    """Find mailings sent to contacts who were not subscribed at send time."""
    return subscriptions.mailings_without_consent(Tables.from_folder(spark, source))


def approx_group_audiences(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct contacts who joined each group or its descendants, per year and overall."""
    return group_estimates.estimate_audiences(Tables.from_folder(spark, source))


def approx_group_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of members shared by each pair of active groups."""
    return group_estimates.estimate_overlaps(Tables.from_folder(spark, source))


def approx_subscription_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the duration of ended subscriptions for each group."""
    return group_estimates.estimate_subscription_lengths(
        Tables.from_folder(spark, source).subscription_history
    )
