"""Shared helpers for the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from kithgate.operators.policy import AccessPolicy
from kithgate.plans.staging import new_scratch_path
from kithgate.sources.store import Store
from kithgate.sources.tables import Tables

# Default evaluation date for queries.
DEFAULT_AS_OF = date(2024, 7, 1)


def load_policy(
    spark: SparkSession, source: str, as_of: date, cascade: bool = False
) -> AccessPolicy:
    """Build the access policy from the tables in a source folder."""
    return AccessPolicy(Tables.from_folder(spark, source), as_of, cascade)


def create_temp_store(spark: SparkSession, source: str) -> Store:
    """Create a temporary store, seeded from the source folder, that lasts for the lifetime of the application."""
    return Store(spark, new_scratch_path(spark), source)
