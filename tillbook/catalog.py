"""Catalog of all data folder queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "kpis",
    "audit",
    "analytics",
    "learning",
    "streaming",
    "operators",
    "functions",
)


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in a package's ``queries`` module whose first parameters are ``spark, data_dir``."""
    module = import_module(f"tillbook.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from every package in ``QUERY_PACKAGES``, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in discover_queries(package).items()
    }
