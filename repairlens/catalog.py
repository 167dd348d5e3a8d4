"""Query registry. A query takes a SparkSession, a data directory and keyword options."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "sources",
    "checks",
    "cases",
    "history",
    "audits",
    "corrections",
    "probes",
    "plans",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"repairlens.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
