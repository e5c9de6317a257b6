"""Named queries, each of which runs a job or analysis over a directory of exported tables and returns the result.

A query is a function of ``(spark, data_dir)``. If its result can be specified exactly, a ``.sql`` file of the same name
in its package provides a DuckDB reference implementation for the tests to compare against. The reference SQL favours
clear correctness over performance and may use the views in ``shared_views.sql``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Every public function defined in a subpackage is a query."""
    package_names = [
        module.name for module in pkgutil.iter_modules(__path__) if module.ispkg
    ]
    subpackages = [
        importlib.import_module(f"{__name__}.{package_name}")
        for package_name in package_names
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's reference SQL as a self-contained statement, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    views_sql = (resources.files(__name__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH RECURSIVE\n{views_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
