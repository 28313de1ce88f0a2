"""Query registry. Each query is a public function in a ``queries`` module taking a session and a data directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "surface",
    "history",
    "market",
    "books",
    "streaming",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (
        import_module(f"strikeline.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
