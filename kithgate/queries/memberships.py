"""Queries for inherited memberships."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgate.functions.dates import has_status
from kithgate.jobs import memberships as jobs
from kithgate.operators import memberships
from kithgate.queries.common import DEFAULT_AS_OF, create_temp_store
from kithgate.sources.tables import Tables


def inherit_memberships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the inherited memberships that propagating all memberships would create."""
    return jobs.inherit_memberships(create_temp_store(spark, source), as_of).select(
        "owner_membership_id",
        "contact_id",
        "relationship_id",
        "membership_type_id",
        "status",
        "join_date",
        "start_date",
        "end_date",
    )


def repair_inherited_memberships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the inherited memberships revoked in each repair iteration and those created afterwards."""
    return jobs.repair_inherited_memberships(create_temp_store(spark, source), as_of)


def membership_passing_relationships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the current relationships that can propagate each membership type, with source and recipient contacts."""
    tables = Tables.from_folder(spark, source)
    current = tables.contact_relationship.where(has_status("current", as_of))
    propagating = memberships.passing_relationships(
        current.where("contact_id_a != contact_id_b"), tables
    )
    return propagating.selectExpr(
        "membership_type_id", "id AS relationship_id", "giver_id", "recipient_id"
    )


def expire_retyped_memberships(spark: SparkSession, source: str) -> DataFrame:
    """Return the inherited memberships that expire because their relationship's type changed."""
    changes = Tables.from_folder(spark, source).relationship_change
    return jobs.expire_retyped_memberships(create_temp_store(spark, source), changes)


def revoke_backdated_memberships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the inherited memberships revoked because their relationship's end date was backdated."""
    changes = Tables.from_folder(spark, source).relationship_change
    return jobs.revoke_backdated_memberships(
        create_temp_store(spark, source), changes, as_of
    )


def membership_seat_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return the used and free seat counts for each inheritable membership."""
    return memberships.seat_usage(
        Tables.from_folder(spark, source).membership
    ).selectExpr(
        "id AS membership_id",
        "contact_id",
        "max_related",
        "copies",
        "seats_used",
        "seats_free",
        "over_limit",
    )


def unsupported_memberships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find active inherited memberships that no longer have a valid owner membership or relationship."""
    return memberships.unsupported_copies(Tables.from_folder(spark, source), as_of)


def membership_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each membership to its root membership and the contact who holds it."""
    return memberships.membership_chains(Tables.from_folder(spark, source).membership)
