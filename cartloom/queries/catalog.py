"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartloom.queries import (
    daily,
    incremental,
    interest_model,
    landing,
    predictions,
    quality,
    reports,
    streams,
    warehouse,
)

QUERY_MODULES = (
    landing,
    warehouse,
    daily,
    incremental,
    reports,
    quality,
    interest_model,
    predictions,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
