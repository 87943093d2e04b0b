"""Predefined queries that run the jobs and reports against a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. The directory holds the
tables declared in :mod:`ballast.sources.tables`. Queries that write output use a new directory
under ``spark.checkpoint.dir`` and return the written data.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_NON_QUERY_MODULES = ("inputs", "sql")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by ``<module>.<function>``."""
    queries = {}
    for module_name in (
        entry.name
        for entry in pkgutil.iter_modules(__path__)
        if entry.name not in _NON_QUERY_MODULES
    ):
        module = importlib.import_module(f"{__name__}.{module_name}")
        for function_name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not function_name.startswith(
                "_"
            ):
                queries[f"{module_name}.{function_name}"] = function
    return queries
