"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries with an exact expected result have an independent reference implementation in DuckDB SQL, in the `sql` folder
next to their module. The tests compare the two.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("wickline.plans", "wickline.jobs", "wickline.streaming", "wickline.models")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function in the catalog under its own name."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def load_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has none. `{{other}}` inlines `other.sql` as a subquery."""
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_reference_sql(match[1])})",
                template,
            )
    return None
