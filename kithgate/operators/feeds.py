"""Deduplicate feeds with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.rights import ACTIONS
from kithgate.plans.staging import Staged


def deduplicate_repeated_keys(
    df: DataFrame, key: str, duplicate_keys: Staged
) -> DataFrame:
    """Return one row per key, given the duplicate keys. If there are few, rows with unique keys are not shuffled."""
    if not duplicate_keys.rows:
        return df
    if not duplicate_keys.is_small:
        return df.dropDuplicates([key])
    keyed_rows = df.where(F.col(key).isNotNull())
    null_key_rows = df.where(F.col(key).isNull())
    lookup_keys = duplicate_keys.hinted.select(F.col(key).alias("_repeated"))
    unique_rows, duplicate_rows = (
        keyed_rows.join(lookup_keys, F.col(key) == F.col("_repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.union(null_key_rows).dropDuplicates([key]))


def distinct_requests(
    requests: DataFrame, actions: Sequence[str], *columns: str
) -> DataFrame:
    """Select `request_id` and the given SQL expressions for each distinct request with one of the given actions.

    Redelivered rows are exact duplicates, so deduplication runs after the projection, on narrower rows.
    """
    return (
        requests.where(F.col("action").isin(*actions))
        .selectExpr("request_id", *columns)
        .distinct()
    )


def access_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct requests to view or edit a contact."""
    return distinct_requests(
        requests, ACTIONS, "user_id", "contact_id", "action", *columns
    )


def get_list_candidates(requests: DataFrame) -> DataFrame:
    """Return the distinct contacts requested per batch, user and action, excluding anonymous requests."""
    return (
        requests.where(f"action IN {ACTIONS} AND user_id IS NOT NULL")
        .select("batch_id", "user_id", "action", "contact_id")
        .distinct()
    )
