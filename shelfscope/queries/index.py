"""Discovery of the built-in queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.queries import (
    charts,
    cleaning,
    competition,
    dashboard,
    feeds,
    history,
    learned,
    loads,
    pages,
    sales,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    pages,
    feeds,
    cleaning,
    loads,
    dashboard,
    charts,
    competition,
    history,
    sales,
    learned,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
