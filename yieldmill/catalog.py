"""Query registry: the public ``(spark, data_dir)`` functions in the ``queries`` modules."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "incremental",
    "streaming",
    "analytics",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of all packages, keyed by name, in definition order."""
    modules = [
        importlib.import_module(f"yieldmill.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
