"""Registry of predefined queries by name, used by the CLI and tests."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    topics = (topic.name for topic in iter_modules(plans.__path__) if topic.ispkg)
    modules = (import_module(f"{plans.__name__}.{topic}.queries") for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
