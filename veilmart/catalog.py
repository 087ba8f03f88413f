"""Query discovery. A query is a public function defined in a package's ``queries`` module."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "load",
    "models",
    "quality",
    "reports",
    "privacy",
    "streaming",
    "estimates",
    "learning",
)


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name. Each takes a SparkSession and dataset path and returns a DataFrame."""
    modules = [import_module(f"veilmart.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
