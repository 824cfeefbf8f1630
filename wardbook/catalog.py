"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# The packages that have a `queries` module.
TOPICS = (
    "plans",
    "jobs",
    "reports",
    "quality",
    "finance",
    "care",
    "streaming",
    "models",
    "explore",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return a package's queries by name, in definition order."""
    module = import_module(f"wardbook.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
