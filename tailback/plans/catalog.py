"""Catalog of named queries. Each takes a session and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingest",
    "readings",
    "features",
    "roads",
    "network",
    "models",
    "streaming",
    "plans",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_package_queries(package: str) -> dict[str, Query]:
    """Return one package's queries, keyed by name."""
    return get_public_functions(import_module(f"tailback.{package}.queries"))


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }
