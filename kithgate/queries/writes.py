"""Dry runs of the jobs that load tables and modify relationships, executed against a temporary store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgate.jobs import intake, loading, merging, nightly, replay, upkeep
from kithgate.plans.joins import get_max_tasks
from kithgate.queries.common import DEFAULT_AS_OF, create_temp_store
from kithgate.sources.schemas import ENDPOINT_AND_TYPE_COLUMNS
from kithgate.sources.tables import Tables


def load_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Load a snapshot and return the loaded, duplicate and quarantined row counts per table."""
    return loading.load_snapshot(create_temp_store(spark, source), source)


def nightly_upkeep(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full nightly job and return the net changes to relationships, contacts, memberships and access."""
    return nightly.nightly_upkeep(create_temp_store(spark, source), source, as_of)


def normalize_relationship_forms(spark: SparkSession, source: str) -> DataFrame:
    """Parse relationship forms into typed rows, reporting an error for each malformed form."""
    requests = Tables.from_folder(spark, source).user_request
    return intake.normalize_forms(create_temp_store(spark, source), requests)


def ingest_relationship_forms(spark: SparkSession, source: str) -> DataFrame:
    """Ingest relationship forms and return the stored and rejected counts per submission."""
    requests = Tables.from_folder(spark, source).user_request
    return intake.ingest_forms(create_temp_store(spark, source), requests)


def save_relationship_forms(spark: SparkSession, source: str) -> DataFrame:
    """Save edits and forms sequentially and return the outcome and stored values of each."""
    tables = Tables.from_folder(spark, source)
    return intake.save_forms(
        create_temp_store(spark, source),
        tables.relationship_change,
        tables.user_request,
    )


def ingest_relationship_creates(spark: SparkSession, source: str) -> DataFrame:
    """Return the outcome and stored edit permission flags of each create in the change feed."""
    changes = Tables.from_folder(spark, source).relationship_change
    return intake.ingest_creates(create_temp_store(spark, source), changes).drop("id")


def validate_relationship_edits(spark: SparkSession, source: str) -> DataFrame:
    """Validate each edit in the change feed and return its outcome with the endpoints and type it would produce."""
    changes = Tables.from_folder(spark, source).relationship_change
    return intake.validate_edits(create_temp_store(spark, source), changes).select(
        "change_id", "outcome", *ENDPOINT_AND_TYPE_COLUMNS
    )


def upsert_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Merge the full change feed into the relationship table and return the result."""
    changes = Tables.from_folder(spark, source).relationship_change
    return intake.upsert_relationships(create_temp_store(spark, source), changes).drop(
        "custom"
    )


def upsert_bucketed_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return the relationship table after bucketing by id, merging the change feed and compacting affected buckets."""
    store = create_temp_store(spark, source)
    changes = store.latest().tables.relationship_change
    loading.bucket_table(store, "contact_relationship", get_max_tasks(changes))
    intake.upsert_relationships(store, changes)
    loading.compact_table(store, "contact_relationship")
    return store.latest().tables.contact_relationship.drop("custom")


def replay_relationship_writes(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Replay the change feed sequentially and return a journal of each change's outcome and side effects."""
    changes = Tables.from_folder(spark, source).relationship_change
    return replay.replay_relationship_writes(
        create_temp_store(spark, source), changes, as_of
    )


def expire_relationships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Disable relationships that have ended and return the effects."""
    return upkeep.expire_relationships(create_temp_store(spark, source), as_of)


def delete_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Apply the deletes in the change feed and return the effects."""
    changes = Tables.from_folder(spark, source).relationship_change
    return upkeep.delete_relationships(create_temp_store(spark, source), changes)


def toggle_relationships(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the edits that enable or disable relationships and return the effects."""
    changes = Tables.from_folder(spark, source).relationship_change
    return upkeep.toggle_relationships(create_temp_store(spark, source), changes, as_of)


def purge_contact_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the links removed when contacts are purged."""
    requests = Tables.from_folder(spark, source).user_request
    return upkeep.purge_contact_links(create_temp_store(spark, source), requests)


def force_type_permissions(spark: SparkSession, source: str) -> DataFrame:
    """Set missing edit permission flags that the relationship type always grants and return the updated rows."""
    return upkeep.force_type_permissions(create_temp_store(spark, source))


def set_household_heads(spark: SparkSession, source: str) -> DataFrame:
    """Derive the head of each household from its relationships."""
    return upkeep.set_household_heads(create_temp_store(spark, source))


def resolve_merge_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each duplicate contact to its final surviving contact."""
    requests = Tables.from_folder(spark, source).user_request
    return merging.resolve_merge_chains(create_temp_store(spark, source), requests)


def merge_contact_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return the outcome for each relationship after merging duplicate contacts."""
    requests = Tables.from_folder(spark, source).user_request
    return merging.merge_contact_relationships(
        create_temp_store(spark, source), requests
    )


def merge_contact_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the group statuses and their history row counts after merging duplicate contacts."""
    requests = Tables.from_folder(spark, source).user_request
    return merging.merge_contact_groups(create_temp_store(spark, source), requests)
