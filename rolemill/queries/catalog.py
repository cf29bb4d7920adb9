"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rolemill.queries import (
    candidates,
    curation,
    embedding,
    feeds,
    market,
    search,
    serving,
    skills,
    tracker,
)

MODULES = (
    feeds,
    curation,
    serving,
    embedding,
    search,
    skills,
    tracker,
    candidates,
    market,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
