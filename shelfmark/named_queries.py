"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.ingestion",
    "plans.silver",
    "plans.gold",
    "plans.quality",
    "plans.upkeep",
    "plans.dashboard",
    "plans.insights",
    "plans.discovery",
    "plans.learning",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module by name. Each takes a session and a data directory."""
    modules = [
        import_module(f"shelfmark.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
