"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kerbside.functions.columns import quoted


def weighted_sum(
    column: str, weight_column: str | None = None, skip_nulls: bool = False
) -> Column:
    """Sum a column, optionally weighted by `weight_column`.

    Any null value makes the sum null, so missing data isn't mistaken for a low total. Set
    `skip_nulls` to ignore nulls instead, as SQL does.
    """
    value_sql = quoted(column)
    sum_sql = (
        f"sum({value_sql} * {quoted(weight_column)})"
        if weight_column
        else f"sum({value_sql})"
    )
    return expr(sum_sql if skip_nulls else _null_if_incomplete_sql(value_sql, sum_sql))


def weighted_mean(
    column: str, weight_column: str | None = None, skip_nulls: bool = False
) -> Column:
    """Average a column, handling weights and nulls as in `weighted_sum`."""
    value_sql = quoted(column)
    mean_sql = f"avg({value_sql})"
    if weight_column:
        mean_sql = f"sum({value_sql} * {quoted(weight_column)}) / sum(nvl2({value_sql}, {quoted(weight_column)}, NULL))"
    return expr(
        mean_sql if skip_nulls else _null_if_incomplete_sql(value_sql, mean_sql)
    )


def decimal_sum(column: str, scale: int = 6) -> Column:
    """Sum a decimal column as `decimal(38, scale)`; null if it has no non-null values."""
    return expr(f"sum(CAST({quoted(column)} AS decimal(38,{scale})))")


def mean_as_double(column: str) -> Column:
    """Average a decimal column as a double; null if it has no non-null values."""
    return expr(f"avg(CAST({quoted(column)} AS double))")


def correlation(x_column: str, y_column: str) -> Column:
    """Compute Pearson correlation over non-null pairs; null if either side is constant in them.

    For a constant column, the built-in `corr` raises an error in ANSI mode, or returns a spurious
    value if floating-point error from merging partitions leaves the variance slightly above 0.
    """
    x, y = quoted(x_column), quoted(y_column)
    paired_x = f"nvl2({y}, {x}, NULL)"
    paired_y = f"nvl2({x}, {y}, NULL)"
    return expr(
        f"""CASE WHEN min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y})) END"""
    )


def _null_if_incomplete_sql(value_sql: str, aggregate_sql: str) -> str:
    return f"CASE WHEN count({value_sql}) = count(*) THEN {aggregate_sql} END"
