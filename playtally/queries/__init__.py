"""Entry points that run each job and analysis on an export of the service's tables: `query(spark, data_dir)`.

The export is read-only. Queries that write use their own warehouse under `spark.checkpoint.dir`,
or the one at `root` if given, and return the results read back from it.

Where a query can be expressed in SQL, it is followed by an equivalent DuckDB statement over the same
tables. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }
