"""Per-worker caching of objects that are too expensive to rebuild for every task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class WorkerCache:
    """An object built once per Python worker from broadcast data and reused across tasks.

    The caller must ensure that `data` is small enough to broadcast.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], data: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
