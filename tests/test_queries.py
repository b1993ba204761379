"""Tests that compare each query with its DuckDB reference SQL, where available."""

import re

import pytest

from tests.odd_tables import EdgeCaseTables
from tests.statements import QUERIES, SQL_STATEMENTS
from tests.support import assert_matches_sql, write_source

# These queries switch plans when their input is too large for a broadcast or a single task.
SIZE_DEPENDENT_QUERIES = (
    "access_paths",
    "refresh_access_cache",
    "contact_search",
    "inherit_memberships",
    "bulk_remove_from_groups",
    "save_group_status",
    "mailings_without_consent",
    "load_snapshot",
    "access_islands",
)

# These queries copy stored rows by id, so duplicate pairs are expected in their output.
ROW_COPY_QUERIES = ("load_snapshot", "secured_user_extract")


@pytest.fixture(scope="session")
def doubled_pairs(spark, tmp_path_factory):
    """Write the edge-case tables with every group_contact row duplicated under a higher id."""
    rows_by_table = EdgeCaseTables(seed=1).rows()
    rows_by_table["group_contact"] += [
        {**row, "id": row["id"] + 10_000} for row in rows_by_table["group_contact"]
    ]
    return write_source(tmp_path_factory.mktemp("doubled"), rows_by_table)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, sql in SQL_STATEMENTS.items()
        if "group_contact" in sql and name not in ROW_COPY_QUERIES
    ],
)
def test_deduplicates_group_contact_pairs(spark, odd_source, doubled_pairs, name):
    sql_without_id = (
        f"SELECT COLUMNS(lambda name: name != 'id') FROM ({SQL_STATEMENTS[name]})"
    )
    assert_matches_sql(
        QUERIES[name](spark, doubled_pairs).drop("id"), sql_without_id, odd_source
    )
