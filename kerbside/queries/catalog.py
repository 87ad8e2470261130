"""Registry of query entry points, used by the CLI and other callers to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.queries import (
    dashboards,
    exploration,
    ingest,
    quality,
    statistics,
    streams,
    warehouse,
)

MODULES = (ingest, quality, exploration, warehouse, dashboards, statistics, streams)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
