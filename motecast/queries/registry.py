"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from motecast.queries import (
    datasets,
    descriptive,
    landing,
    models,
    series,
    sources,
    streams,
    surroundings,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    landing,
    sources,
    surroundings,
    series,
    datasets,
    descriptive,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
