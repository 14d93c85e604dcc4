"""Discovery of built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketmill.plans import (
    audit,
    dashboard,
    ingest,
    live,
    opening_hours,
    patterns,
    predictions,
    service,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]
_MODULES = (
    ingest,
    dashboard,
    audit,
    service,
    opening_hours,
    patterns,
    live,
    predictions,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
