"""Tests for correlations and least-squares fits where rounding error can give spurious results."""

from __future__ import annotations

import pytest

from kerbside.operators.correlation import correlations
from kerbside.operators.regression import linear_fit, two_predictor_fit
from tests.comparison import assert_rows, assert_same_table


@pytest.fixture
def partly_constant(spark):
    """Return data whose constant column gets a nonzero variance when partition moments merge."""
    df = spark.range(1001, numPartitions=37)
    return df.selectExpr(
        "3.7D AS constant", "double(id % 17) AS a", "double(id % 5 + id) AS b"
    )


def test_correlation_is_null_for_constant_column(partly_constant):
    result = correlations(partly_constant, ["constant", "a"])
    assert_rows(result, [("constant", "a", 1001, None, None)])


@pytest.mark.parametrize("columns", [("constant", "a", "b"), ("a", "b", "constant")])
def test_two_predictor_fit_is_null_for_constant_column(partly_constant, columns):
    assert_rows(
        two_predictor_fit(partly_constant, *columns), [(1001, None, None, None, None)]
    )


def test_linear_fit_is_null_for_constant_predictor(partly_constant):
    assert_rows(
        linear_fit(partly_constant, "constant", "a"), [(1001, None, None, 3.7, 3.7)]
    )


def test_two_predictor_fit_is_null_for_collinear_predictors(partly_constant):
    df = partly_constant.selectExpr("a", "2 * a + 1 AS twice", "b")
    assert_rows(
        two_predictor_fit(df, "a", "twice", "b"), [(1001, None, None, None, None)]
    )


def test_weighted_fit_matches_replicated_rows_with_large_offset(spark):
    df = spark.range(500).selectExpr(
        "1e7 + id / 7 AS x", "id % 13 + id AS y", "id % 4 + 1 AS w"
    )
    replicated = df.selectExpr("x", "y", "explode(sequence(1, w))")
    assert_same_table(
        linear_fit(df, "x", "y", weight="w"), linear_fit(replicated, "x", "y")
    )
