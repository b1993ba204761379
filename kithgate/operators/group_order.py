"""Prevent an older group request from overriding a newer one, regardless of which jobs process them or when.

All group jobs share one ledger of claims. A request claims each (group, contact) pair it sets, even if the status is
unchanged. A sync call also claims its contact, with a null group, because it would have reverted any earlier 'Added'.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.filters import lookup
from kithgate.operators.groups import GROUP_CONTACT_KEYS, get_syncable_groups
from kithgate.plans.joins import skew_join


def build_claims(changes: DataFrame, sync_calls: DataFrame | None = None) -> DataFrame:
    """Build ledger rows from status changes and sync calls. Both inputs must have a `request_id`."""
    pair_claims = changes.groupBy(*GROUP_CONTACT_KEYS).agg(
        F.expr("max(request_id) AS request_id"), F.expr("boolean(NULL) AS public_only")
    )
    return (
        pair_claims
        if sync_calls is None
        else pair_claims.union(
            sync_calls.selectExpr("NULL", "contact_id", "request_id", "public_only")
        )
    )


def add_latest_claims(
    changes: DataFrame, ledger: DataFrame | None, groups: DataFrame
) -> DataFrame:
    """Add `settled_at` (the pair's latest claim) and `is_overtaken` (whether a newer claim supersedes the change)."""
    if ledger is None:
        return changes.selectExpr(
            "*", "bigint(NULL) AS settled_at", "false AS is_overtaken"
        )
    claims = lookup(ledger, changes.select("contact_id"))
    latest_by_pair = (
        claims.where("public_only IS NULL")
        .groupBy(*GROUP_CONTACT_KEYS)
        .agg(F.expr("max(request_id) AS settled_at"))
    )
    latest_by_contact = claims.groupBy("contact_id").agg(
        F.expr("max(request_id) FILTER (WHERE public_only IS NOT NULL) AS any_call"),
        F.expr("max(request_id) FILTER (WHERE NOT public_only) AS full_call"),
    )
    latest_claim_expr = "greatest(settled_at, if(status = 'Added' AND can_be_left, if(is_public, any_call, full_call), NULL))"
    return (
        skew_join(
            skew_join(changes, latest_by_pair, GROUP_CONTACT_KEYS, "left"),
            latest_by_contact,
            ["contact_id"],
            "left",
        )
        .join(get_syncable_groups(groups), "group_id", "left")
        .selectExpr(
            *changes.columns,
            "settled_at",
            f"(request_id < {latest_claim_expr}) IS TRUE AS is_overtaken",
        )
    )
