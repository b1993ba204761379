"""Filter tables by key sets that may be as large as the tables themselves."""

from pyspark.sql import DataFrame

from kithgate.plans.joins import skew_join


def lookup(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `table` to `keys` on all columns of `keys`. Null keys never match."""
    # Drop null join keys first, or they would all be shuffled to a single task.
    keyed_rows = table.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in keys.columns)
    )
    return skew_join(keyed_rows, keys.dropna().distinct(), keys.columns, "left_semi")


def exclude_deleted_contacts(
    df: DataFrame, contacts: DataFrame, column: str = "contact_id"
) -> DataFrame:
    """Keep the rows whose contact exists and has `is_deleted` set to false (not null)."""
    non_deleted_ids = contacts.where("NOT is_deleted").selectExpr(f"id AS {column}")
    return df.join(non_deleted_ids, column, "left_semi")


def filter_by_endpoint(relationships: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keep the relationships with a given `contact_id` as an endpoint; `matched_end` is 'a', 'b' or 'both'."""
    contact_ids = contacts.selectExpr("contact_id", "true AS is_chosen").distinct()
    flagged = relationships
    for side in "ab":
        flagged = skew_join(
            flagged,
            contact_ids.toDF(f"contact_id_{side}", f"has_{side}"),
            [f"contact_id_{side}"],
            "left",
        )
    return flagged.where("has_a OR has_b").selectExpr(
        "* EXCEPT (has_a, has_b)",
        "CASE WHEN has_a AND has_b THEN 'both' WHEN has_a THEN 'a' ELSE 'b' END AS matched_end",
    )
