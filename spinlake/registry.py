"""Query registry, built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "model",
    "plans",
    "analytics",
    "quality",
    "maintenance",
    "streaming",
    "mining",
    "learning",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a feed archive directory."""
    modules = [import_module(f"spinlake.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
