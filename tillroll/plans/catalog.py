"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    baskets,
    customers,
    estimates,
    lines,
    loading,
    markets,
    predictions,
    products,
    publishing,
    quality,
    reports,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    lines,
    reports,
    publishing,
    loading,
    quality,
    markets,
    products,
    customers,
    baskets,
    estimates,
    predictions,
    streams,
    warehouse,
)


class NamedQuery(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def named_queries() -> dict[str, NamedQuery]:
    """Return every public function in the query modules, with its ``<NAME>_SQL`` constant if defined."""
    return {
        name: NamedQuery(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
