"""Registry of all queries that take a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowtide.diagnostics import queries as diagnostics
from flowtide.history import queries as history
from flowtide.ingest import queries as ingest
from flowtide.learning import queries as learning
from flowtide.profiling import queries as profiling
from flowtide.reports import queries as reports
from flowtide.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in each package's ``queries`` module that return a DataFrame."""
    return {
        name: query
        for module in (
            ingest,
            reports,
            history,
            diagnostics,
            profiling,
            learning,
            streaming,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and query.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
