"""Registry of named queries: the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "marts",
    "sources",
    "reports",
    "audits",
    "analytics",
    "streaming",
    "learning",
)


def named_queries() -> dict[str, Query]:
    """Return all query functions by name. Each takes a SparkSession and a data directory."""
    modules = (import_module(f"footfall.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
