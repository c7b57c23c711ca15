"""Discovery of archive queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from daylume import plans


def discover_archive_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
