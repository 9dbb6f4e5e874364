"""Discover the library's queries: public functions with the signature `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "audits", "analytics", "streaming")


def find_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for package in (
        importlib.import_module(f"gaugebook.{subpackage}") for subpackage in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                (name, function) for name, function in functions if _is_query(function)
            )
    return queries


def get_sql_definition(query: Query) -> str | None:
    """Return a query's equivalent DuckDB SQL over the four tables, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters == ["spark", "data_dir"] and not function.__name__.startswith("_")
