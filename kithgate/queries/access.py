"""Queries for users' view and edit access to contacts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgate.jobs import access as jobs
from kithgate.operators import (
    access_cache,
    candidates,
    grants,
    legacy_access,
    reach,
    rights,
    row_security,
)
from kithgate.operators.feeds import access_requests, get_list_candidates
from kithgate.plans.joins import union_all
from kithgate.plans.staging import new_scratch_path
from kithgate.queries.common import DEFAULT_AS_OF, load_policy, create_temp_store
from kithgate.sources.tables import Tables

# Age of the initial cache in `secure_records_from_cache`.
CACHE_AGE = timedelta(days=91)


def grant_arcs(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the directed grants derived from relationships and their four permission flags."""
    return grants.grant_arcs(
        Tables.from_folder(spark, source).contact_relationship, as_of
    ).drop("relationship_id")


def direct_access(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the contacts each user can access directly through their own relationships."""
    policy = load_policy(spark, source, as_of)
    return reach.direct_access(policy.tables.capability, policy.graph)


def inherited_access(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each user's permitted contacts with cascading disabled (at most two hops)."""
    policy = load_policy(spark, source, as_of)
    return reach.inherited_access(policy.tables.capability, policy.graph)


def access_closure(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the transitive closure of each user's grants, with the minimum hop count per contact."""
    return jobs.publish_permitted_sets(create_temp_store(spark, source), as_of)


def edit_closure(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the contacts each user can reach transitively through edit grants only."""
    policy = load_policy(spark, source, as_of)
    return reach.access_closure(
        policy.tables.capability, policy.graph.where("can_edit")
    )


def access_paths(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the shortest grant path from each user to each reachable contact, as ids joined by '>'."""
    policy = load_policy(spark, source, as_of)
    paths = reach.access_paths(policy.tables.capability, policy.graph)
    return paths.selectExpr(
        "user_id", "contact_id", "depth", "array_join(path, '>') AS path"
    )


def access_scope(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's access scope (all, assigned or none) per operation code."""
    return rights.access_scope(Tables.from_folder(spark, source).capability)


def access_decisions(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the decision and matching rule for every view and edit request."""
    requests = Tables.from_folder(spark, source).user_request
    return jobs.decide_requests(
        create_temp_store(spark, source), requests, as_of
    ).select("request_id", "allowed", "rule")


def cascading_access_decisions(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return access decisions with cascading enabled, including the length of the granting path."""
    policy = load_policy(spark, source, as_of, cascade=True)
    decisions = policy.decide(access_requests(policy.tables.user_request))
    return decisions.select("request_id", "allowed", "rule", "depth")


def indexed_access_decisions(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return cascading access decisions from a stored reachability index that does not materialize pairs."""
    store = create_temp_store(spark, source)
    decisions = jobs.decide_by_index(store, store.latest().tables.user_request, as_of)
    return decisions.select("request_id", "allowed", "rule")


def legacy_access_decisions(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the legacy application's decision for every view and edit request."""
    policy = load_policy(spark, source, as_of)
    decisions = legacy_access.legacy_decisions(
        access_requests(policy.tables.user_request), policy
    )
    return decisions.select("request_id", "allowed", "rule")


def legacy_cascading_access_decisions(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the legacy application's decisions with second-degree permissions enabled."""
    policy = load_policy(spark, source, as_of, cascade=True)
    decisions = legacy_access.legacy_decisions(
        access_requests(policy.tables.user_request), policy
    )
    return decisions.select("request_id", "allowed", "rule")


def allow_lists(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Filter each call's candidate contacts to those its user may view or edit."""
    policy = load_policy(spark, source, as_of)
    return candidates.build_allow_lists(
        get_list_candidates(policy.tables.user_request), policy
    )


def legacy_allow_lists(spark: SparkSession, source: str) -> DataFrame:
    """Return the legacy application's allow list for each call, with second-degree permissions enabled."""
    tables = Tables.from_folder(spark, source)
    return legacy_access.legacy_allow_lists(
        get_list_candidates(tables.user_request), tables
    )


def refresh_access_cache(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the access cache after a forced refresh for all users."""
    return jobs.refresh_access_cache(
        create_temp_store(spark, source), as_of, force=True
    )


def indexed_access_cache(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the access cache by joining against a stored reachability index instead of traversing the graph."""
    store = create_temp_store(spark, source)
    jobs.publish_reach_index(store, as_of)
    return jobs.refresh_access_cache(store, as_of, force=True)


def visible_contacts(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the contacts visible to restricted users through grants or the employer and household rule."""
    policy = load_policy(spark, source, as_of)
    restricted_users = policy.rights.where(
        "action = 'view' AND on_assigned AND NOT on_all"
    )
    rule = candidates.employer_and_household_rule(policy.tables.contact)
    return candidates.extend_rule_with_grants(rule, restricted_users, policy)


def related_candidates(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested contacts that are one or two edit grants away from the requesting user."""
    policy = load_policy(spark, source, as_of)
    return candidates.related_candidates(
        get_list_candidates(policy.tables.user_request), policy
    )


def permissioned_contacts(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF, name: str = "r"
) -> DataFrame:
    """Return the organisations each user may act for, filtered by a name substring."""
    tables = Tables.from_folder(spark, source)
    return candidates.permissioned_contacts(
        tables.capability, tables, as_of, contact_type="Organization", name=name
    )


def secure_records(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the contact records visible to each restricted user."""
    policy = load_policy(spark, source, as_of)
    records = policy.tables.contact_record.selectExpr(
        "id AS record_id", "contact_id", "record_type", "amount"
    )
    return row_security.secure_by_policy(records.distinct(), ["contact_id"], policy)


def secure_records_from_cache(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each restricted user's records using a three-month-old cache, backfilled for users with no cached rows."""
    store = create_temp_store(spark, source)
    jobs.refresh_access_cache(store, as_of - CACHE_AGE, force=True)
    cache = jobs.fill_cache_for_readers(store, as_of)
    tables = store.latest().tables
    records = tables.contact_record.selectExpr(
        "id AS record_id", "contact_id", "record_type", "amount"
    )
    return access_cache.secure_from_cache(
        records.distinct(), "contact_id", cache, tables
    )


def secure_two_party_records(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the records for which a restricted user can view both parties."""
    policy = load_policy(spark, source, as_of)
    party_cols = ["contact_id", "source_contact_id"]
    records = policy.tables.contact_record.selectExpr(
        "id AS record_id", *party_cols
    ).dropna()
    return row_security.secure_by_policy(records.distinct(), party_cols, policy)


def record_audience_sizes(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the restricted users who can view all parties of each record, using stored bitmaps."""
    store = create_temp_store(spark, source)
    other_id_expr = "nvl(source_contact_id, contact_id) AS other_id"
    records = (
        store.latest()
        .tables.contact_record.selectExpr(
            "id AS record_id", "contact_id", other_id_expr
        )
        .distinct()
    )
    viewer_counts = jobs.publish_audiences(store, as_of).count_viewers(
        records, ["contact_id", "other_id"]
    )
    return viewer_counts.select("record_id", "viewers")


def secured_user_extract(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Extract the rows of six tables visible to the top requester with global access and the top requester without."""
    store = create_temp_store(spark, source)
    tables = store.latest().tables
    request_counts = tables.user_request.groupBy("user_id").agg(
        F.expr("count(DISTINCT request_id) AS requests")
    )
    users = (
        rights.get_action_rights(tables.capability)
        .where("action = 'view'")
        .join(request_counts, "user_id", "left")
    )
    top_users = (
        users.groupBy("on_all")
        .agg(F.expr("min_by(user_id, (-zeroifnull(requests), user_id))"))
        .collect()
    )
    extracts = [
        spark.read.schema(
            "user_id long, table_name string, id long, contact_id long, other_id long"
        ).parquet()
    ]
    for _, user_id in top_users:
        for table, df in jobs.extract_for_user(
            store, user_id, as_of, new_scratch_path(spark)
        ).items():
            party_exprs = (
                f"{party} AS {alias}"
                for party, alias in zip(jobs.PARTIES[table], ("contact_id", "other_id"))
            )
            extracts.append(
                df.selectExpr(
                    f"{user_id}L AS user_id",
                    f"'{table}' AS table_name",
                    "id",
                    *party_exprs,
                )
            )
    return union_all(extracts)


def secured_contribution_totals(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the contribution totals visible to each user under row-level security."""
    policy = load_policy(spark, source, as_of)
    return row_security.compute_contribution_totals(
        policy.tables.contact_record, policy
    )
