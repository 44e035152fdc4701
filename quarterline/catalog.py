"""Query discovery. A query takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "reports", "streaming", "models")


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(member).return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by package, module and name."""
    queries = {}
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(importlib.import_module(module.name))
            queries |= {
                name: member
                for name, member in members
                if _is_query(member, module.name)
            }
    return queries
