"""Registry of all queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from starassay.queries import (
    activity,
    archive,
    crawls,
    models,
    networks,
    profiles,
    scores,
    streams,
    suspects,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    scores,
    activity,
    profiles,
    archive,
    crawls,
    suspects,
    networks,
    models,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in one of ``QUERY_MODULES``, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in QUERY_MODULES
    for name, query in discover_queries(module).items()
}
