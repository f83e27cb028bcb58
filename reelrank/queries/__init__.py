"""Predefined queries over a directory of the service's tables, each taking (spark, data_dir).

Where a result can be expressed in SQL, a constant next to the query holds reference SQL in DuckDB's
dialect, written for clarity rather than scale. It documents the result, and tests compare the two.
Queries write any output to a new directory under `spark.checkpoint.dir`; to choose the
location, call the job in `reelrank.plans` or `reelrank.streaming` directly.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = "ingest profiles baselines splits training scoring evaluation served streams".split()


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
