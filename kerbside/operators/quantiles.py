"""Exact quantiles and ranks for groups of any size.

The built-in `percentile` keeps all of a group's distinct values in one task's memory. This module
instead works on pre-aggregated value counts, ranked across range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbside.operators.ranking import with_running_totals


def rank_value_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative counts for `quantile`. Expects one row per group and `value`, with count `n`."""
    return with_running_totals(counts, ["n"], ["value"], by)


def quantile(probability: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile of `rank_value_counts` output.

    The quantile is at zero-based position `probability * (count - 1)` in the sorted values.
    Decimal inputs produce an exact decimal result.
    """
    position = f"(overall_n - 1) * {Decimal(str(probability)):f}"
    lower = f"min(CASE WHEN running_n > floor({position}) THEN value END)"
    upper = f"min(CASE WHEN running_n > ceil({position}) THEN value END)"
    return expr(f"{lower} + ({upper} - {lower}) * max(pmod({position}, 1))")
