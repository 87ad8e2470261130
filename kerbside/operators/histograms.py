"""Counts of values in bins and grid cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, lit, posexplode, struct

from kerbside.functions.columns import alias_expressions, quoted
from kerbside.functions.numbers import to_double_literal, finite, floor_to_multiple
from kerbside.operators.columns import (
    drop_null_keys,
    map_columns,
    single_row,
    summarise,
)

# A value that exceeds a bin edge by at most this fraction of the width stays in the lower bin.
EDGE_TOLERANCE = 1e-8


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    weight: str | None = None,
    bounds_df: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, including empty bins.

    Returns `variable`, `bin`, `bin_lower`, `bin_upper` and `n`. Bins are closed on the right; the
    first is centred on the minimum and the last on the maximum. A constant column has one bin,
    and a column without values has none. Rows are weighted by the `weight` column, if given.

    The input is scanned twice regardless of the number of columns: for min/max, then for counts.
    To avoid the first scan, pass a smaller `bounds_df` with the same min and max in each column.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    double_casts = {name: f"double({quoted(name)})" for name in columns}
    numeric_df = df.select(
        *alias_expressions(**double_casts, _weight=quoted(weight) if weight else "1L")
    )
    numeric_df = map_columns(numeric_df, columns, finite)
    bounds_source = map_columns(
        (bounds_df or df).select(*alias_expressions(**double_casts)), columns, finite
    )

    min_max_exprs = [
        f"struct(min({quoted(name)}), max({quoted(name)}))" for name in columns
    ]
    axes, bin_exprs = [], []
    for name, (min_value, max_value) in zip(
        columns, bounds_source.selectExpr(*min_max_exprs).first()
    ):
        n_bins = 0 if min_value is None else bins if min_value < max_value else 1
        lo = to_double_literal(min_value or 0)
        hi = to_double_literal(max_value or 0)
        width = f"({hi} - {lo}) / {n_bins - 1}" if n_bins > 1 else "double(NULL)"
        bin_index = (
            f"ceil(({quoted(name)} - {lo}) / ({width}) - 0.5D - {EDGE_TOLERANCE}D)"
        )
        bin_exprs.append(f"nvl2({quoted(name)}, coalesce(int({bin_index}), 0), NULL)")
        axis = alias_expressions(
            variable=lit(name), n_bins=str(n_bins), lo=lo, hi=hi, width=width
        )
        axes.append(struct(*axis))

    explode_sql = f"posexplode(array({', '.join(bin_exprs)})) AS (axis, bin)"
    counts = summarise(
        numeric_df.selectExpr(explode_sql, "_weight"), ["axis", "bin"], n="sum(_weight)"
    )
    all_bins = (
        single_row(df.sparkSession)
        .select(posexplode(array(*axes)).alias("axis", "fields"))
        .selectExpr("axis", "fields.*", f"explode(sequence(0, {bins - 1})) AS bin")
        .filter("bin < n_bins")
    )
    return all_bins.join(broadcast(counts), ["axis", "bin"], "left").selectExpr(
        "variable",
        "bin",
        "coalesce(lo + (bin - 0.5D) * width, lo) AS bin_lower",
        "coalesce(lo + (bin + 0.5D) * width, hi) AS bin_upper",
        "coalesce(n, 0) AS n",
    )


def grid_counts(df: DataFrame, bin_widths: Mapping[str, int]) -> DataFrame:
    """Count rows (`n`) per non-empty cell of a zero-aligned grid, keyed by its lower edges."""
    lower_edges = {
        name: floor_to_multiple(name, width) for name, width in bin_widths.items()
    }
    return summarise(
        drop_null_keys(df, bin_widths).withColumns(lower_edges),
        list(bin_widths),
        n="count(*)",
    )
