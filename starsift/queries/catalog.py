"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starsift.queries import (
    dashboard,
    ingest,
    insights,
    labels,
    leads,
    learning,
    quality,
    refresh,
    streams,
    tables,
)

_QUERY_MODULES = (
    refresh,
    tables,
    leads,
    ingest,
    quality,
    labels,
    dashboard,
    insights,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
