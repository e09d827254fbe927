"""Predefined queries. Each takes a SparkSession and a warehouse directory, and returns a DataFrame.

Queries never modify the warehouse. Those that run a job do so as a dry run in a sandbox on shared scratch
storage. The exceptions are the two queries that load the session's database.

Where a query can be expressed in SQL, a constant next to it holds a DuckDB reference implementation, written for
clarity rather than scale. The tests compare the results of the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{entry.name}")
        for entry in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    }
