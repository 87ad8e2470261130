"""Fare models that are robust to outliers such as refunds, surges and mistyped amounts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kerbside.functions.columns import alias_expressions
from kerbside.functions.numbers import to_double_literal
from kerbside.models.training import find_hot_levels, is_held_out, join_factor_terms
from kerbside.operators.columns import (
    drop_null_keys,
    single_row,
    union_with_label,
    summarise,
)
from kerbside.operators.regression import solve_ridge_per_row
from kerbside.operators.robust import huber_fit
from kerbside.plans.fares import TARIFF_COLUMNS
from kerbside.sources.scratch import cached, materialize, checkpoint, scratch_scope
from kerbside.sources.store import TableStore

FARE_MODEL = "fare_model"

# Residuals larger than this many USD are penalised linearly rather than quadratically.
HUBER_THRESHOLD = 2.0

# Tariff components, mapped to the SQL for the quantity each one multiplies.
_FARE_COMPONENTS = {
    "base_fare": "1D",
    "per_km": "double(distance_km)",
    "per_min": "double(duration_min)",
}

# Categorical factors that affect the tariff, mapped to the SQL for a ride's level.
_FACTORS = {
    "city": "city",
    "promo_code": "promo_code",
    "weekend": "string(weekday(date) >= 5)",
}

# Regularise each adjustment as if there were one extra 10 km, 20-minute ride that needed none.
_RIDGE_PENALTIES = [scale**2 / 3 for scale in (1, 10, 20)]


def robust_fare_fit(rides: DataFrame, threshold: float = HUBER_THRESHOLD) -> DataFrame:
    """Return one row with the base fare, per-km and per-minute rates that minimise Huber loss."""
    fit = huber_fit(rides, ["distance_km", "duration_min"], "fare", threshold)
    names = (*_FARE_COMPONENTS, "mean_loss")
    values = [*fit.coefficients, fit.mean_loss] if fit else [None] * len(names)
    fit_columns = {
        name: lit(value).cast("double") for name, value in zip(names, values)
    }
    n_rides = lit(fit.n if fit else 0).cast("bigint")
    return single_row(rides.sparkSession).select(
        *alias_expressions(n=n_rides, **fit_columns)
    )


def train_fare_model(rides: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Fit a tariff table with columns `factor`, `level`, `base_fare`, `per_km` and `per_min`.

    The row with factor `all` is the baseline tariff. The others are adjustments for each city, each
    promo code and weekends; the ridge penalty shrinks those of rare levels. A ride's tariff is the
    sum of the matching rows.

    Adjustments are backfitted one factor at a time, by reweighted least squares under the Huber
    loss, until an iteration reduces the total `miss` by at most `tolerance` per ride, or 1 overall.
    `miss` is a ride's error mapped to between 0 and 1, so outliers can't dominate convergence.
    """
    priced = drop_null_keys(rides, TARIFF_COLUMNS)
    baseline = robust_fare_fit(priced).select(*_FARE_COMPONENTS).fillna(0)
    baseline_sql = " + ".join(
        f"{to_double_literal(a)} * {b}"
        for a, b in zip(baseline.first(), _FARE_COMPONENTS.values())
    )
    examples = priced.select("ride_id", "city", "promo_code", "date", *TARIFF_COLUMNS)
    with cached(examples), scratch_scope(rides.sparkSession):
        hot_levels = find_hot_levels(examples, _FACTORS)
        terms, previous_error = {}, math.inf
        while True:
            for factor in _FACTORS:
                joined = join_factor_terms(examples, _FACTORS, terms, hot_levels)
                refitted = materialize(
                    _refit_factor(joined, baseline_sql, list(terms), factor)
                )
                non_null_levels = drop_null_keys(refitted, ["level"])
                terms[factor] = non_null_levels.select("level", *_term_names(factor))
            n, total_error = (
                summarise(refitted, [], n="sum(n)", miss="sum(miss)").fillna(0).first()
            )
            if not previous_error - total_error > max(tolerance * n, 1):
                break
            previous_error = total_error
        tables = {
            factor: df.toDF("level", *_FARE_COMPONENTS) for factor, df in terms.items()
        }
        tables["all"] = baseline.selectExpr("'all' AS level", "*")
        return checkpoint(union_with_label("factor", tables))


def predict_fares(rides: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add `predicted_fare`. A null or unseen city, promo code or date gets no adjustment."""

    def get_terms(factor: str) -> DataFrame:
        terms = tariffs.filter(col("factor") == factor).select(
            "level", *_FARE_COMPONENTS
        )
        return terms.toDF("level", *_term_names(factor))

    baseline = {
        name: get_terms("all").select(name).scalar() for name in _term_names("all")
    }
    joined = join_factor_terms(
        rides, _FACTORS, {factor: get_terms(factor) for factor in _FACTORS}
    )
    predicted = alias_expressions(
        predicted_fare=_fare_contribution_sql(["all", *_FACTORS])
    )
    return joined.withColumns(baseline).select(*rides.columns, *predicted)


def train_and_score(store: TableStore, rides: DataFrame) -> DataFrame:
    """Train and save the fare model, and return each held-out ride's fare and `predicted_fare`."""
    model = train_fare_model(rides.filter(~is_held_out()))
    tariffs = store.replace(FARE_MODEL, model.hint("rebalance"))
    store.commit()
    held_out = drop_null_keys(rides, TARIFF_COLUMNS).filter(is_held_out())
    return predict_fares(held_out, tariffs).select("ride_id", "fare", "predicted_fare")


def _term_names(factor: str) -> list[str]:
    return [f"_{factor}_{component}" for component in _FARE_COMPONENTS]


def _fare_contribution_sql(factors: Sequence[str]) -> str:
    """Build SQL for the amount that the given factors' joined terms add to a ride's fare."""
    pairs = (
        pair
        for factor in factors
        for pair in zip(_term_names(factor), _FARE_COMPONENTS.values())
    )
    return (
        " + ".join(f"coalesce({term}, 0) * {quantity}" for term, quantity in pairs)
        or "0"
    )


def _refit_factor(
    joined: DataFrame, baseline_sql: str, fitted_factors: Sequence[str], factor: str
) -> DataFrame:
    """Refit one factor with the others fixed, also returning each level's `n` and pre-refit `miss`.

    Rides with large residuals are downweighted. Each level is an independent 3-by-3 linear system.
    """
    other_factors = [name for name in fitted_factors if name != factor]
    weighted = joined.selectExpr(
        f"{_FACTORS[factor]} AS level",
        *(
            f"{quantity} AS x{i}"
            for i, quantity in enumerate(_FARE_COMPONENTS.values())
        ),
        f"fare - ({baseline_sql} + {_fare_contribution_sql(other_factors)}) AS target",
        f"abs(fare - ({baseline_sql} + {_fare_contribution_sql(fitted_factors)})) AS error",
    ).withColumn("weight", expr(f"1 / greatest(1, error / {HUBER_THRESHOLD}D)"))
    indices = range(len(_FARE_COMPONENTS))
    normal_equations = summarise(
        weighted,
        ["level"],
        n="count(*)",
        miss=f"sum(error / (error + {HUBER_THRESHOLD}D))",
        **{
            f"left_{i}_{j}": f"sum(weight * x{i} * x{j})"
            for i in indices
            for j in indices[i:]
        },
        **{f"right_{i}": f"sum(weight * x{i} * target)" for i in indices},
    )
    return solve_ridge_per_row(normal_equations, _term_names(factor), _RIDGE_PENALTIES)
