"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    alerts,
    collectors,
    estimates,
    exchanges,
    ingest,
    models,
    reports,
    series,
    store,
    streams,
    summaries,
)

_MODULES = (
    store,
    ingest,
    summaries,
    reports,
    alerts,
    series,
    collectors,
    exchanges,
    estimates,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
