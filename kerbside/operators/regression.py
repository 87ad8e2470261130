"""Least-squares regression computed in a single aggregation.

The fits use Spark's centred moments rather than raw sums of squares, which lose precision when
values are large and close together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

from kerbside.functions.columns import alias_expressions, quoted
from kerbside.operators.columns import summarise
from kerbside.operators.joins import join_lookup, join_on, ensure_size_estimate


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all the given columns are finite."""
    return df.filter(" AND ".join(f"abs({quoted(c)}) < double('inf')" for c in columns))


def solve_normal_equations(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a small, possibly collinear or badly scaled system."""
    scale = np.sqrt(np.diag(lhs))
    scale[scale == 0] = 1
    solution, *_ = np.linalg.lstsq(
        lhs / np.outer(scale, scale), rhs / scale, rcond=1e-13
    )
    return solution / scale


def solve_ridge_per_row(
    df: DataFrame, coef_cols: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Solve one ridge regression per row, using Gaussian elimination in Spark expressions.

    Each row holds its normal equations as `left_<i>_<j>` (i <= j) and `right_<i>`; those columns
    are dropped from the result. The penalties must be positive.
    """
    size = len(coef_cols)
    for k, penalty in enumerate(penalties):
        # A reduced diagonal entry can only be negative through rounding error, so clamp it.
        pivot = f"left_{k}_{k}"
        df = df.withColumn(pivot, greatest(pivot, lit(0.0)) + penalty)
        reduced = {}
        for i in range(k + 1, size):
            ratio = col(f"left_{k}_{i}") / col(pivot)
            reduced[f"right_{i}"] = col(f"right_{i}") - ratio * col(f"right_{k}")
            for j in range(i, size):
                reduced[f"left_{i}_{j}"] = col(f"left_{i}_{j}") - ratio * col(
                    f"left_{k}_{j}"
                )
        df = df.withColumns(reduced)
    for k in reversed(range(size)):
        solved = sum(
            col(f"left_{k}_{j}") * col(coef_cols[j]) for j in range(k + 1, size)
        )
        df = df.withColumn(
            coef_cols[k], (col(f"right_{k}") - solved) / col(f"left_{k}_{k}")
        )
    return df.drop(
        *(name for name in df.columns if name.startswith(("left_", "right_")))
    )


def linear_fit(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Regress `y` on `x` per group, returning `n`, `slope`, `intercept`, `x_min` and `x_max`.

    Only rows where both are finite are used. The coefficients are null if `x` has fewer than two
    distinct values. `weight` is a column of frequency weights. Rows are pre-aggregated by weight,
    so it should have low cardinality.
    """
    points = filter_finite_rows(df, [x, y]).select(
        *by,
        *alias_expressions(_x=f"double({quoted(x)})", _y=f"double({quoted(y)})"),
        *alias_expressions(_weight=quoted(weight) if weight else "1L"),
    )
    moments = summarise(
        points,
        [*by, "_weight"] if weight else by,
        n="coalesce(sum(_weight), 0)",
        mean_x="avg(_x)",
        mean_y="avg(_y)",
        var_x="var_pop(_x)",
        cov_xy="covar_pop(_x, _y)",
        x_min="min(_x)",
        x_max="max(_x)",
    )
    if weight:
        moments = _pool_moments(moments, by)
    slope = "if(x_min < x_max, try_divide(cov_xy, var_x), NULL)"
    coefficients = alias_expressions(
        slope=slope, intercept=f"mean_y - {slope} * mean_x"
    )
    return moments.select(*by, "n", *coefficients, "x_min", "x_max")


def _pool_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool subgroup moments by adding the within-subgroup and between-subgroup (co)variances."""
    window = Window.partitionBy(*by)
    with_shares = moments.withColumn("share", col("n") / F.sum("n").over(window))
    offsets = {
        f"offset_{axis}": col(f"mean_{axis}")
        - expr(f"sum(share * mean_{axis})").over(window)
        for axis in "xy"
    }
    return summarise(
        with_shares.withColumns(offsets),
        by,
        n="coalesce(sum(n), 0)",
        mean_x="sum(share * mean_x)",
        mean_y="sum(share * mean_y)",
        var_x="sum(share * (var_x + offset_x * offset_x))",
        cov_xy="sum(share * (cov_xy + offset_x * offset_y))",
        x_min="min(x_min)",
        x_max="max(x_max)",
    )


def with_fitted_values(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    lines: DataFrame | None = None,
    fixed_groups: bool = False,
) -> DataFrame:
    """Return the rows with finite `x` and `y`, adding their group's linear prediction (`fitted`).

    Pass a precomputed `linear_fit` result as `lines` to avoid refitting. Set `fixed_groups` if
    the set of groups is small and fixed, so that the coefficients can always be broadcast.
    """
    lines = linear_fit(df, x, y, by) if lines is None else lines
    lines = lines.select(*by, *alias_expressions(_line="struct(slope, intercept)"))
    points = filter_finite_rows(df, [x, y])
    if not by:
        points = points.withColumn("_line", lines.scalar())
    elif fixed_groups:
        points = join_on(points, broadcast(lines), by, "left", null_safe=True)
    else:
        points = join_lookup(points, ensure_size_estimate(lines), by, null_safe=True)
    fitted = expr(f"_line.intercept + _line.slope * {quoted(x)}")
    return points.withColumn("fitted", fitted).drop("_line")


def two_predictor_fit(
    df: DataFrame,
    x1: str,
    x2: str,
    y: str,
    by: Sequence[str] = (),
    min_rows: int = 30,
    max_collinearity: float = 0.9999,
) -> DataFrame:
    """Regress `y` on two predictors per group.

    Returns `n`, `intercept`, `first_slope`, `second_slope` and `r_squared`. All but `n` are null
    where the fit would be unreliable: below `min_rows`, with a constant column, or where the
    squared correlation of the two predictors exceeds `max_collinearity`.
    """
    columns = {"a": x1, "b": x2, "y": y}
    points = filter_finite_rows(df, list(columns.values())).select(
        *by,
        *alias_expressions(
            **{f"_{alias}": f"double({quoted(c)})" for alias, c in columns.items()}
        ),
    )
    moments = summarise(
        points,
        by,
        n="count(*)",
        all_vary=" AND ".join(f"min(_{c}) < max(_{c})" for c in columns),
        **{f"mean_{c}": f"avg(_{c})" for c in columns},
        **{f"var_{c}": f"var_pop(_{c})" for c in columns},
        **{f"cov_{c}{d}": f"covar_pop(_{c}, _{d})" for c, d in ("ab", "ay", "by")},
    )
    is_valid = f"""n >= {min_rows} AND all_vary
        AND cov_ab * cov_ab <= {max_collinearity}D * var_a * var_b"""
    determinant = expr(f"if({is_valid}, var_a * var_b - cov_ab * cov_ab, NULL)")
    solved = moments.withColumn("determinant", determinant).selectExpr(
        "*",
        "try_divide(cov_ay * var_b - cov_by * cov_ab, determinant) AS first_slope",
        "try_divide(cov_by * var_a - cov_ay * cov_ab, determinant) AS second_slope",
    )
    return solved.select(
        *by,
        "n",
        *alias_expressions(
            intercept="mean_y - first_slope * mean_a - second_slope * mean_b"
        ),
        "first_slope",
        "second_slope",
        *alias_expressions(
            r_squared="try_divide(first_slope * cov_ay + second_slope * cov_by, var_y)"
        ),
    )
