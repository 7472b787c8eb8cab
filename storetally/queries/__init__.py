"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data create a new warehouse in the session's shared directory and return the rows read back from it.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingestion",
    "catalog",
    "reports",
    "traffic",
    "products",
    "audits",
    "estimates",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPICS)
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
