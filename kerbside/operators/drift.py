"""Exact distribution drift between two samples of the same variables, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbside.operators.columns import union_with_label, summarise, unpivot_columns
from kerbside.operators.ranking import with_running_totals

_SIDES = ("old", "new")


def distribution_drift(
    old_df: DataFrame, new_df: DataFrame, by: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Return both samples' non-null counts, null rates and `max_gap` per group and `variable`.

    `max_gap` is the two-sample Kolmogorov-Smirnov statistic, or null if a sample has no values.
    Value counts are aggregated before any shuffle, then accumulated over range partitions.
    """
    columns = [*by, *variables]
    combined = union_with_label(
        "side", {"old": old_df.select(columns), "new": new_df.select(columns)}
    )
    group_keys = [*by, "variable"]
    counts = summarise(
        unpivot_columns(combined, keep=[*by, "side"]),
        [*group_keys, "value"],
        **{f"rows_{side}": f"count_if(side = '{side}')" for side in _SIDES},
        **{side: f"count_if(side = '{side}' AND value IS NOT NULL)" for side in _SIDES},
    )
    ecdf_exprs = [f"try_divide(running_{side}, overall_{side})" for side in _SIDES]
    return summarise(
        with_running_totals(counts, _SIDES, ["value"], group_keys),
        group_keys,
        **{f"n_{side}": f"sum({side})" for side in _SIDES},
        **{
            f"missing_{s}": f"try_divide(sum(rows_{s} - {s}), sum(rows_{s}))"
            for s in _SIDES
        },
        max_gap=f"max(abs({' - '.join(ecdf_exprs)}))",
    )
