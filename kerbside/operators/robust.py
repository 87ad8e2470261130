"""Linear regression under the Huber loss with a fixed threshold.

MLlib's Huber regression also fits a scale for the residuals, so its threshold isn't in the
target's units. Here each iteration is one aggregation that computes a few sums per feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from kerbside.functions.columns import quoted
from kerbside.functions.numbers import to_double_literal
from kerbside.operators.columns import summarise
from kerbside.operators.regression import filter_finite_rows
from kerbside.sources.scratch import cached

# Relative tolerances for rounding error: in a sum over rows, and in a single residual.
_ROUNDING, _ROW_ROUNDING = 1e-13, 4e-16
# Each line search pass splits the remaining breakpoints into this many quantile buckets.
_SEARCH_PARTS = 32


class HuberFit(NamedTuple):
    """Fit result: row count, coefficients (intercept, then one slope per feature) and mean loss."""

    n: int
    coefficients: list[float]
    mean_loss: float


class LossEvaluation(NamedTuple):
    """The loss and its derivatives at one set of coefficients, averaged over the rows.

    `descent` is the negative gradient, and `strength` is the mean absolute per-row gradient.
    `magnitude` is the root mean square size of the operands of the inlier residuals, used to
    estimate rounding error.
    """

    n: int
    loss: float
    magnitude: float
    descent: np.ndarray
    strength: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray


def huber_fit(
    df: DataFrame, features: Sequence[str], target: str, threshold: float
) -> HuberFit | None:
    """Minimise the mean Huber loss over rows with finite values. Return None if there are none."""
    points = filter_finite_rows(df, [*features, target]).selectExpr(
        *(f"double({quoted(name)}) AS x{index}" for index, name in enumerate(features)),
        f"double({quoted(target)}) AS y",
    )
    with cached(points):
        return minimise(HuberLoss(points, threshold), len(features) + 1)


def minimise(
    loss: HuberLoss, n_terms: int, tolerance: float = 1e-10, max_iter: int = 300
) -> HuberFit | None:
    """Iterate until the gradient is within the relative `tolerance`, allowing for rounding error.

    Newton's method uses only the curvature of inliers. It converges in a few steps but can
    overshoot. Iteratively reweighted least squares (IRLS) also uses the outliers, and always
    descends but converges slowly. Steps shift gradually from IRLS to Newton, falling back to a
    line search when one is far too long or too short.
    """
    coefs = np.zeros(n_terms)
    current = loss.evaluate(coefs)
    if current is None:
        return None
    for iteration in range(max_iter):
        if _is_minimum(current, tolerance):
            return HuberFit(current.n, coefs.tolist(), current.loss)
        step = _newton_step(current, 0.1 ** min(iteration, 100), tolerance)
        candidate = loss.evaluate(coefs + step)
        start_rate = current.descent @ step
        end_rate = candidate.descent @ step
        if abs(end_rate) > 0.9 * start_rate or candidate.loss > current.loss * (
            1 + _ROUNDING
        ):
            step = step * _line_search(loss, coefs, step, start_rate, end_rate)
            candidate = loss.evaluate(coefs + step)
        coefs, current = coefs + step, candidate
    raise ArithmeticError(f"the Huber fit did not converge in {max_iter} steps")


def _principal_axes(hessian: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled Hessian's eigenvectors (as rows, in original units) and eigenvalues."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    eigvals, axes = np.linalg.eigh(hessian / np.outer(scale, scale))
    return axes.T / scale, np.maximum(eigvals, 0)


def _is_minimum(current: LossEvaluation, tolerance: float) -> bool:
    """Check convergence, allowing for residual rounding only in directions that affect inliers."""
    axes, eigvals = _principal_axes(current.inlier_curvature)
    noise = _ROW_ROUNDING * current.magnitude * np.sqrt(eigvals)
    return all(
        np.abs(axes @ current.descent)
        <= tolerance * np.abs(axes) @ current.strength + noise
    )


def _newton_step(
    current: LossEvaluation, damping: float, tolerance: float
) -> np.ndarray:
    """Compute a damped Newton step.

    Along a direction with zero curvature, the step is very long if the loss decreases, else zero.
    """
    axes, eigvals = _principal_axes(
        current.inlier_curvature + damping * current.outlier_curvature
    )
    rates = axes @ current.descent
    is_flat = (eigvals < _ROUNDING) & (
        np.abs(rates) <= tolerance / 10 * np.abs(axes) @ current.strength
    )
    return np.where(is_flat, 0, rates) / np.maximum(eigvals, _ROUNDING) @ axes


def _line_search(
    loss: HuberLoss,
    coefs: np.ndarray,
    step: np.ndarray,
    start_rate: float,
    end_rate: float,
) -> float:
    """Find the step size that minimises the loss, given the descent rates at sizes 0 and 1.

    The descent rate is piecewise linear, with a breakpoint wherever a row crosses the threshold.
    """
    low, high = (0.0, start_rate), (1.0, end_rate)
    if end_rate > 0:
        low, high = high, (math.inf, -math.inf)
    while low[1] - high[1] > start_rate / 10 and (
        breakpoints := loss.kinks(coefs, step, low[0], high[0])
    ):
        for step_size, rate in zip(breakpoints, loss.falls(coefs, step, breakpoints)):
            if rate <= 0:
                high = step_size, rate
                break
            low = step_size, rate
    if math.isinf(high[0]) or low[1] <= high[1]:
        return low[0]
    return low[0] + (high[0] - low[0]) * low[1] / (low[1] - high[1])


class HuberLoss:
    """Huber loss for features `x0`, `x1`, ... and target `y`. Each public method is one scan."""

    def __init__(self, points: DataFrame, threshold: float) -> None:
        self._points = points
        self._limit = to_double_literal(threshold)
        self._terms = ["1D", *points.columns[:-1]]

    def evaluate(self, coefs: np.ndarray) -> LossEvaluation | None:
        """Compute the loss and its derivatives at `coefs`. Return None if there are no rows."""
        terms, threshold = self._terms, self._limit
        abs_terms = [f"abs({term})" for term in terms]
        scored = self._points.selectExpr(
            "*", f"y - {_dot_product_sql(coefs, terms)} AS r"
        ).selectExpr(
            "*",
            f"{self._pull('r')} AS pull",
            f"double(abs(r) <= {threshold}) AS inlier",
            f"if(abs(r) <= {threshold}, 0D, {threshold} / abs(r)) AS outlier",
            f"if(abs(r) <= {threshold}, abs(y) + {_dot_product_sql(np.abs(coefs), abs_terms)}, 0D) AS size",
        )
        products = [f"{a} * {b}" for a in terms for b in terms]

        def means_sql(weight: str, values: Sequence[str]) -> str:
            return f"array({', '.join(f'sum({weight} * {value}) / count(*)' for value in values)})"

        n, loss, magnitude, *vectors, inlier, outlier = summarise(
            scored,
            [],
            n="count(*)",
            loss="avg(pull * (r - pull / 2))",
            magnitude="sqrt(avg(size * size))",
            descent=means_sql("pull", terms),
            strength=means_sql("abs(pull)", abs_terms),
            inlier=means_sql("inlier", products),
            outlier=means_sql("outlier", products),
        ).first()
        if not n:
            return None
        matrices = np.reshape([inlier, outlier], (2, len(terms), len(terms)))
        return LossEvaluation(n, loss, magnitude, *np.array(vectors), *matrices)

    def kinks(
        self, coefs: np.ndarray, step: np.ndarray, low: float, high: float
    ) -> list[float]:
        """Return quantiles of the step sizes in (`low`, `high`) where a row hits the threshold."""
        crossings_sql = ", ".join(
            f"try_divide(r {sign} {self._limit}, move)" for sign in "+-"
        )
        breakpoints = self._along(coefs, step).selectExpr(
            f"explode(array({crossings_sql})) AS kink"
        )
        in_range = breakpoints.filter((col("kink") > low) & (col("kink") < high))
        probs = np.linspace(0, 1, _SEARCH_PARTS + 1).tolist()
        return sorted(
            set(in_range.agg(percentile_approx("kink", probs, 1000)).first()[0] or [])
        )

    def falls(
        self, coefs: np.ndarray, step: np.ndarray, step_sizes: Sequence[float]
    ) -> Sequence[float]:
        """Return the descent rate (negative derivative of the loss along `step`) at each size."""
        residuals = (
            self._pull(f"r - {to_double_literal(size)} * move") for size in step_sizes
        )
        return (
            self._along(coefs, step)
            .selectExpr(*(f"avg({r} * move)" for r in residuals))
            .first()
        )

    def _along(self, coefs: np.ndarray, step: np.ndarray) -> DataFrame:
        fitted = _dot_product_sql(coefs, self._terms)
        delta = _dot_product_sql(step, self._terms)
        return self._points.selectExpr(f"y - {fitted} AS r", f"{delta} AS move")

    def _pull(self, residual: str) -> str:
        return f"greatest(-{self._limit}, least({self._limit}, {residual}))"


def _dot_product_sql(coefficients: np.ndarray, terms: Sequence[str]) -> str:
    products = (
        f"{to_double_literal(value)} * {term}"
        for value, term in zip(coefficients, terms)
    )
    return f"({' + '.join(products)})"
