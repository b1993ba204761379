"""Resolve user rights for each action. A null right is treated as not granted, and edit implies view."""

from pyspark.sql import DataFrame

from kithgate.sources.schemas import RIGHTS

ACTIONS = ("view", "edit")

# The application's operation codes, and the read-only subset.
OPERATION_CODES = (1, 2, 3, 4, 5, 6)
VIEW_OPERATION_CODES = (2, 5)


def get_user_rights(capability: DataFrame) -> DataFrame:
    """Return `user_id` and the rights columns, with nulls converted to false."""
    return capability.selectExpr(
        "user_id", *(f"{right} IS TRUE AS {right}" for right in RIGHTS)
    )


def get_action_rights(capability: DataFrame) -> DataFrame:
    """Return one row per user and action, with access flags for all, assigned, own and deleted contacts."""
    return capability.selectExpr("*", f"explode(array{ACTIONS}) AS action").selectExpr(
        "user_id",
        "action",
        *(
            f"(edit_{scope} OR view_{scope} AND action = 'view') IS TRUE AS on_{scope}"
            for scope in ("all", "assigned", "self")
        ),
        "access_deleted IS TRUE AS on_deleted",
    )


def access_scope(capability: DataFrame) -> DataFrame:
    """Return the contact access scope ('all', 'assigned' or 'none') for each user and operation code."""
    return (
        get_action_rights(capability)
        .selectExpr("*", f"explode(array{OPERATION_CODES}) AS operation_code")
        .where(f"action = if(operation_code IN {VIEW_OPERATION_CODES}, 'view', 'edit')")
        .selectExpr(
            "user_id",
            "operation_code",
            "CASE WHEN on_all THEN 'all' WHEN on_assigned THEN 'assigned' ELSE 'none' END AS access_scope",
        )
    )
