"""Catalog queries and their equivalent DuckDB SQL statements, where defined."""

from importlib import import_module
from importlib.util import find_spec

from kithgate.queries.catalog import get_all_queries

QUERIES = get_all_queries()

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
