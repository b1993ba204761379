"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kithgate.queries import (
    access,
    audits,
    groups,
    memberships,
    models,
    relationships,
    search,
    streams,
    writes,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            access,
            audits,
            relationships,
            writes,
            memberships,
            groups,
            search,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
