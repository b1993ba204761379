"""Contact search queries with per-user access control."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kithgate.jobs.groups import add_search_results_to_groups
from kithgate.jobs.search import answer_searches
from kithgate.operators.listing import employments
from kithgate.operators.search import (
    SearchResults,
    run_searches,
    parse_search_requests,
    search_within_groups,
    get_searchable_records,
)
from kithgate.queries.common import DEFAULT_AS_OF, load_policy, create_temp_store


def contact_search(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested page of matching contacts for each 'search' request."""
    return _run_search_requests(spark, source, as_of).pages()


def indexed_contact_search(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the `contact_search` pages, looking up name fragments by their rarest trigram in a stored index."""
    store = create_temp_store(spark, source)
    return answer_searches(store, store.latest().tables.user_request, as_of)


def search_group_members(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested page of each search within a group, including saved searches and descendant groups."""
    policy = load_policy(spark, source, as_of)
    return search_within_groups(
        parse_search_requests(policy.tables.user_request), policy
    )


def search_initial_index(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the alphabetical index of each search: match counts by first letter."""
    return _run_search_requests(spark, source, as_of).initial_index()


def search_records(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the records and memberships of each search's matches, year to date as of the day before `as_of`."""
    results = _run_search_requests(spark, source, as_of)
    end_date = as_of - timedelta(days=1)
    records = get_searchable_records(
        results.policy.tables, date(end_date.year, 1, 1), end_date
    )
    return results.records(records).select("request_id", *records.columns)


def search_related_contacts(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the employers of each search's matches, limited to those the requesting user may view."""
    results = _run_search_requests(spark, source, as_of)
    tables = results.policy.tables
    return results.related(
        employments(tables.contact_relationship, tables.relationship_type)
    )


def add_search_results_to_group(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the 'search_add' requests and return the contacts added to each group."""
    store = create_temp_store(spark, source)
    return add_search_results_to_groups(
        store, store.latest().tables.user_request, as_of
    )


def _run_search_requests(
    spark: SparkSession, source: str, as_of: date
) -> SearchResults:
    policy = load_policy(spark, source, as_of)
    return run_searches(parse_search_requests(policy.tables.user_request), policy)
