"""Row numbers and running totals over groups of any size.

A window function sends each group to one task. This module range-partitions the rows into slices
instead. Each slice is summed independently, then offset by the group's total in preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from kerbside.functions.columns import ColumnOrName, alias_expressions
from kerbside.operators.joins import join_on
from kerbside.sources.scratch import checkpoint

# Floating-point sums vary slightly between runs, so they are ranked at nine decimal places.
RANK_DECIMAL_PLACES = 9

_SLICE_COLUMN = "_slice"


def round_for_ranking(value: ColumnOrName) -> Column:
    """Round a computed double so that equal values tie regardless of summation order."""
    return F.round(value, RANK_DECIMAL_PLACES)


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<measure>` and the group total `overall_<measure>`.

    `order` must have no ties within a group, and measures must not be null.
    """
    # Range boundaries are sampled, so checkpoint to keep slice assignments stable downstream.
    slices = checkpoint(
        df.repartitionByRange(*by, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN, *by)
    running_window = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for measure in measures:
        totals[f"running_{measure}"] = F.sum(measure).over(running_window)
        totals[f"overall_{measure}"] = F.sum(measure).over(slice_window)
    n_slices = slices.selectExpr(f"coalesce(max({_SLICE_COLUMN}), 0) + 1").collect()[0][
        0
    ]
    if n_slices <= 1:
        return slices.withColumns(totals).drop(_SLICE_COLUMN)

    local_totals = slices.repartitionById(n_slices, _SLICE_COLUMN).withColumns(totals)
    offsets = _compute_slice_offsets(slices, measures, by)
    joined = join_on(
        local_totals, broadcast(offsets), [_SLICE_COLUMN, *by], "left", null_safe=True
    )
    adjusted_totals = {
        name: expr(f"`{name}` + coalesce(`_{name}`, 0)") for name in totals
    }
    return joined.withColumns(adjusted_totals).select(*df.columns, *totals)


def _compute_slice_offsets(
    slices: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each group's totals over the preceding slices and over all other slices.

    Only a slice's first and last groups can cross its boundaries, so the result has at most two
    rows per slice, regardless of the number of groups.
    """
    subtotals = slices.groupBy(_SLICE_COLUMN, *by).agg(
        *alias_expressions(**{m: F.sum(m) for m in measures})
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {"_n_slices": count("*").over(group_window)}
    for measure in measures:
        offsets[f"_running_{measure}"] = F.sum(measure).over(preceding_window)
        offsets[f"_overall_{measure}"] = F.sum(measure).over(group_window) - col(
            measure
        )
    return subtotals.withColumns(offsets).filter("_n_slices > 1").drop(*measures)


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. `order` must have no ties."""
    with_ones = df.withColumn("rows", lit(1))
    ranked = with_running_totals(with_ones, ["rows"], order, by)
    return ranked.select(*df.columns, *alias_expressions(position="running_rows"))


def sort_desc(
    df: DataFrame, metric: str, tie_breakers: Sequence[ColumnOrName]
) -> DataFrame:
    """Rank rows by `metric` descending, then by `tie_breakers` ascending, with nulls last.

    The rank is returned as `position`, because stored tables don't preserve row order.
    """
    return with_position(
        df, [desc_nulls_last(metric), *map(asc_nulls_last, tie_breakers)]
    )


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group, with their `position`.

    Spark keeps only `k` rows per group in each task before the shuffle, so no task receives all of
    a large group. With `by`, this holds for `k` up to the session's window group limit
    threshold, 1,000 by default.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)
