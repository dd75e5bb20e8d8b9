"""Predefined queries over a landing folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write tables or exports use a new scratch folder, so the landing folder is never modified.
Each ``*_sql`` module contains the equivalent DuckDB SQL, which the tests use to compute expected results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = ("layers", "series", "research", "trending", "seeds", "streams", "learning")


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
