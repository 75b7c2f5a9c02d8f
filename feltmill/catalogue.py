"""Query registry. Each query takes ``(spark, data_dir)`` and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("parsing", "model", "plans", "privacy", "audits", "analytics", "streaming")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"feltmill.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
