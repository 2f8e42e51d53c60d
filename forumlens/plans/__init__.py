"""Predefined analyses of a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input tables are listed in ``forumlens.sources.tables``. Plans that write output use the current run's scratch
directory. Companion ``_sql`` modules hold equivalent DuckDB queries for the plans that can be expressed in SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every plan in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
