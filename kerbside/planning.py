"""DataFrame size and row-order checks that operators use to choose an execution strategy."""

from __future__ import annotations

import re
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from kerbside.functions.columns import quoted

# Physical plan nodes whose output order is deterministic whenever their input order is.
_ORDER_PRESERVING_NODES = {
    "FileSourceScanExec",
    "LocalTableScanExec",
    "RangeExec",
    "ProjectExec",
    "FilterExec",
    "GenerateExec",
    "UnionExec",
    "CoalesceExec",
}

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, based on compressed file sizes. Runs no Spark job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(frame: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast threshold."""
    return estimate_size_bytes(frame) <= _get_broadcast_threshold(frame)


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether the DataFrame's in-memory size is within the broadcast threshold.

    Millions of duplicate rows compress to a tiny file, so a DataFrame with a small estimate is
    measured, and the measurement is cached.
    """
    if not is_broadcastable(frame):
        return False
    if frame not in _size_cache:
        size_exprs = [f"{8 + 8 * len(frame.columns)}L"]
        for name, dtype in frame.dtypes:
            if dtype.startswith(("string", "binary", "array", "map", "struct")):
                size_exprs.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
        _size_cache[frame] = (
            frame.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0] or 0
        )
    return _size_cache[frame] <= _get_broadcast_threshold(frame)


def has_deterministic_order(frame: DataFrame) -> bool:
    """Check whether a retried task produces its rows in the same order.

    This holds for file scans, but not after a shuffle. Unknown plan nodes are treated as shuffles.
    """
    return _preserves_order(frame._jdf.queryExecution().sparkPlan())


def _preserves_order(step: Any) -> bool:
    node_type = step.getClass().getSimpleName()
    if node_type == "BroadcastHashJoinExec":
        return _preserves_order(step.streamedPlan())
    children = map(step.children().apply, range(step.children().size()))
    return node_type in _ORDER_PRESERVING_NODES and all(map(_preserves_order, children))


def _get_broadcast_threshold(frame: DataFrame) -> int:
    setting = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
