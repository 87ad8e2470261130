"""Check that Huber regression reaches the minimum loss on small inputs with extreme fare outliers."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from kerbside.operators.robust import LossEvaluation, huber_fit, minimise
from tests.datasets import create_df


class InMemoryHuberLoss:
    """NumPy version of `HuberLoss` for testing many inputs without running a Spark job per pass."""

    def __init__(self, rows):
        self.x = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
        self.y = rows[:, -1]

    def evaluate(self, coefficients):
        x = self.x
        residuals = self.y - self.x @ coefficients
        n = len(self.y)
        clipped = np.clip(residuals, -2, 2)
        is_inlier = abs(residuals) <= 2
        row_magnitudes = is_inlier * (abs(self.y) + abs(x) @ abs(coefficients))
        outlier_weights = ~is_inlier * 2 / np.maximum(abs(residuals), 2)
        sums = (
            clipped @ x,
            abs(clipped) @ abs(x),
            x.T * is_inlier @ x,
            x.T * outlier_weights @ x,
        )
        loss = np.mean(clipped * (residuals - clipped / 2))
        magnitude = np.sqrt(np.mean(row_magnitudes**2))
        return LossEvaluation(n, loss, magnitude, *(total / n for total in sums))

    def kinks(self, coefficients, direction, low, high):
        pairs = zip(self.y - self.x @ coefficients, self.x @ direction)
        breakpoints = {
            (residual + bound) / slope
            for residual, slope in pairs
            if slope
            for bound in (-2, 2)
        }
        return sorted(point for point in breakpoints if low < point < high)

    def falls(self, coefficients, direction, step_sizes):
        residuals = self.y - self.x @ coefficients
        slopes = self.x @ direction
        return [
            np.mean(np.clip(residuals - step_size * slopes, -2, 2) * slopes)
            for step_size in step_sizes
        ]

    def least(self):
        """Brute-force the minimum loss over all assignments of rows to the three Huber regions."""
        regions = np.array(list(product((-2, 0, 2), repeat=len(self.y))))
        inlier_design = (regions == 0)[:, :, None] * self.x
        pseudoinverse = np.linalg.pinv(inlier_design)
        outlier_term = pseudoinverse @ pseudoinverse.mT @ (regions @ self.x)[:, :, None]
        abs_errors = abs(
            self.y - (pseudoinverse @ self.y + outlier_term[:, :, 0]) @ self.x.T
        )
        return (
            np.where(abs_errors <= 2, abs_errors**2 / 2, 2 * abs_errors - 2)
            .mean(axis=1)
            .min()
        )


def few_rides(seed):
    """Generate up to six (km, minutes, fare) rows, including extreme fare outliers."""
    rng = np.random.default_rng(seed)
    km = rng.integers(1, 40, rng.integers(1, 7))
    minutes = 2 * km + rng.integers(0, rng.choice([1, 20]), len(km))
    fares = np.round(3 + 1.2 * km + 0.3 * minutes + rng.normal(0, 8, len(km)))
    fares[: rng.integers(1, 3)] = rng.choice(
        [1e3, 1e6, 1e9, 999_999_999_999, -999_999_999_999]
    )
    return np.column_stack([km, minutes, fares])


def assert_minimizes_loss(fit, rows):
    """Assert that the loss is minimal, allowing for floating-point error from large coefficients."""
    loss = InMemoryHuberLoss(rows)
    rounding_error = (
        4e-16 * (abs(loss.x) @ np.abs(fit.coefficients) + abs(loss.y)).max()
    )
    assert fit.mean_loss <= loss.least() * (1 + 1e-9) + 2 * rounding_error, rows


def fit_on_spark(spark, rows):
    points = create_df(
        spark, np.array(rows, float), km="double", minutes="double", fare="double"
    )
    return huber_fit(points.coalesce(1), ["km", "minutes"], "fare", threshold=2)


@pytest.mark.parametrize(
    ("rows", "minimum"),
    [
        (
            [(36, 73, 999_999_999_999), (12, 36, 30), (10, 22, 25), (37, 83, 84)],
            4.88549618e11,
        ),
        ([(31, 68, 1e9), (20, 54, 49), (28, 69, 67), (21, 60, 55)], 311_320_732.25),
    ],
)
def test_minimizes_loss_with_one_extreme_outlier_in_four_rows(spark, rows, minimum):
    assert fit_on_spark(spark, rows).mean_loss == pytest.approx(minimum, rel=1e-9)


@pytest.mark.parametrize("seed", range(4))
def test_minimizes_loss_for_random_small_inputs_on_spark(spark, seed):
    assert_minimizes_loss(fit_on_spark(spark, few_rides(seed)), few_rides(seed))


def test_minimizes_loss_for_random_small_inputs_in_memory():
    for rows in map(few_rides, range(3000)):
        assert_minimizes_loss(minimise(InMemoryHuberLoss(rows), 3), rows)
