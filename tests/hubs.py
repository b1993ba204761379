"""Generators for test tables that are too large to define row by row."""

from kithgate import AccessPolicy, Tables
from tests.support import TODAY

# At this size, a cross join of a hub's neighbours would produce ten billion rows.
HUB_SIZE = 100_000


def populate_tables(tables: Tables, **dfs) -> Tables:
    """Populate empty tables from DataFrames, filling missing columns with nulls."""
    return tables.replacing(
        **{
            name: getattr(tables, name).unionByName(df, allowMissingColumns=True)
            for name, df in dfs.items()
        }
    )


def build_hub_policy(spark, tables: Tables) -> AccessPolicy:
    """Build a policy where every user can view contact 0, and contact 0 can view every contact with an even ID."""
    ids_df = spark.range(HUB_SIZE)
    relationships_df = ids_df.selectExpr(
        "id",
        "id AS contact_id_a",
        "0L AS contact_id_b",
        "true AS is_active",
        "true AS is_permission_a_b_v",
        "id % 2 = 0 AS is_permission_b_a_v",
    )
    contact_df = ids_df.selectExpr(
        "id", "false AS is_deleted", "array(string(id)) AS tags"
    )
    capability_df = ids_df.selectExpr("id AS user_id", "true AS view_assigned")
    return AccessPolicy(
        populate_tables(
            tables,
            contact=contact_df,
            capability=capability_df,
            contact_relationship=relationships_df,
        ),
        TODAY,
    )


def build_overlapping_hubs(
    spark, tables: Tables, num_hubs: int, fanout: int, id_step: int
) -> Tables:
    """Build a ring of hubs with `num_hubs * fanout**2` two-hop paths from users to contacts.

    User u links to `fanout` consecutive hubs starting at u, and contact c is reachable from `fanout` hubs
    starting at c. User u has the ID `(u + 1) * id_step`, and hubs have negative IDs.
    """
    edges_df = spark.range(num_hubs * fanout).selectExpr(
        f"id DIV {fanout} AS key", f"-1 - (key + id % {fanout}) % {num_hubs} AS hub"
    )
    endpoints_sql = f"stack(2, (key + 1) * {id_step}, hub, hub, key) AS (contact_id_a, contact_id_b)"
    return populate_tables(
        tables,
        contact=spark.range(-num_hubs, num_hubs).selectExpr(
            "id", "false AS is_deleted"
        ),
        capability=spark.range(1, num_hubs + 1).selectExpr(
            f"id * {id_step} AS user_id", "true AS view_assigned"
        ),
        contact_relationship=edges_df.selectExpr(
            endpoints_sql, "true AS is_active", "true AS is_permission_a_b_v"
        ),
    )
