"""Registry of built-in jobs. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "reports",
    "quality",
    "history",
    "streaming",
    "learning",
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [
        importlib.import_module(f"wardhouse.{package}.jobs") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
