"""Discovery of built-in queries by name.

A built-in query is a function `<name>_query(spark, data_dir)` that runs one job over a directory of
Parquet tables. If its result can be expressed in plain SQL, `sql/<name>.sql` next to its module
holds a DuckDB reference query that the tests compare it against. A `${other}` placeholder in a SQL
file includes another SQL file as a subquery.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = (
    "analytics",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "steps",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Return all built-in queries over the trade tables, keyed by name."""
    registry = {}
    for subpackage in _QUERY_PACKAGES:
        for module_info in pkgutil.iter_modules(
            [str(_PACKAGE / subpackage)], f"{__package__}.{subpackage}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.endswith("_query") and function.__module__ == module.__name__:
                    registry[name.removesuffix("_query")] = function
    return registry


def expected_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query or shared subquery, or None if it has none."""
    path = next(_PACKAGE.glob(f"*/sql/{name}.sql"), None)
    return path and expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each `${name}` placeholder with the named SQL statement, in parentheses."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{expected_sql(match[1])})", statement
    )
