"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from citydesk.plans import (
    context,
    dashboard,
    downloads,
    export,
    geography,
    handover,
    loading,
    pages,
    patterns,
    prediction,
    streams,
)

QUERY_MODULES = (
    downloads,
    export,
    loading,
    streams,
    dashboard,
    patterns,
    geography,
    prediction,
    context,
    pages,
    handover,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
