"""Catalog of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linepulse.plans import (
    edge,
    fleet,
    kpis,
    loading,
    monitoring,
    parser,
    predictions,
    process,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            edge,
            parser,
            loading,
            kpis,
            fleet,
            process,
            monitoring,
            predictions,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
