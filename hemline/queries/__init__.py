"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files put them
in a new scratch directory; use ``hemline.jobs`` to choose the destination. Each module has a
matching ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module_name in module_names
        if not module_name.endswith("_sql")
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
