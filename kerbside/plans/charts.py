"""Data for the exploratory charts: distributions, trend lines and scatter points.

`rides` is the output of `enrich_rides` or `build_weighted_rides`; `summary` is a `driver_summary`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit

from kerbside.operators.columns import (
    rename_columns,
    single_row,
    summarise,
    unpivot_columns,
)
from kerbside.operators.histograms import histogram
from kerbside.operators.regression import linear_fit, with_fitted_values
from kerbside.plans.enrichment import get_weight_column
from kerbside.plans.summaries import count_rides
from kerbside.sources.scratch import checkpoint

HISTOGRAM_VARIABLES = ("distance_km", "duration_min", "fare")
FARE_PREDICTORS = ("distance_km", "duration_min")

_EXPERIENCE_CHART = {
    "x": "experience_years",
    "y": "avg_rating_rides",
    "by": ["active_status"],
}


def ride_histograms(
    rides: DataFrame,
    variables: Sequence[str] = HISTOGRAM_VARIABLES,
    bins: int = 30,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute histograms of the given variables (by default distance, duration and fare)."""
    return histogram(rides, variables, bins, get_weight_column(rides), extremes)


def rides_per_driver_histogram(summary: DataFrame, bins: int = 15) -> DataFrame:
    """Compute a histogram of the number of rides per driver."""
    counts = checkpoint(summarise(summary, ["n_rides"], n_drivers="count(*)"))
    binned = histogram(counts, ["n_rides"], bins, weight="n_drivers")
    return rename_columns(binned, {"n": "n_drivers"}).drop("variable")


def rating_counts(rides: DataFrame) -> DataFrame:
    """Count rides per exact rating, with a separate row for unrated rides."""
    return count_rides(rides, "rating")


def fare_trend_lines(
    rides: DataFrame, variables: Sequence[str] = FARE_PREDICTORS
) -> DataFrame:
    """Fit a least-squares line of fare on each variable. Variables without data still get a row."""
    weight = get_weight_column(rides)
    id_cols = ["fare", weight] if weight else ["fare"]
    points = unpivot_columns(
        rides.select(*id_cols, *variables), values_to="x", keep=id_cols
    )
    lines = linear_fit(points, "x", "fare", ["variable"], weight)
    all_variables = single_row(rides.sparkSession).select(
        explode(lit(list(variables))).alias("variable")
    )
    return all_variables.join(broadcast(lines), "variable", "left").fillna({"n": 0})


def fare_trend_points(rides: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Return the points of the two fare scatter charts, each with its `fitted_fare`.

    `rides` must have one row per point, as from `enrich_rides` or `replicate_rides_by_weight`.
    Pass a precomputed `fare_trend_lines` result as `lines` to avoid refitting.
    """
    if get_weight_column(rides):
        raise ValueError("weighted rides don't have a row for each point")
    id_cols = ["ride_id", "fare"]
    points = unpivot_columns(
        rides.select(*id_cols, *FARE_PREDICTORS), values_to="x", keep=id_cols
    )
    fitted = with_fitted_values(
        points, "x", "fare", ["variable"], lines, fixed_groups=True
    )
    return fitted.selectExpr(
        "variable", "ride_id", "x", "fare", "fitted AS fitted_fare"
    )


def rating_experience_fit(summary: DataFrame) -> DataFrame:
    """Regress drivers' mean ride rating on their experience, separately for each status."""
    return linear_fit(summary, **_EXPERIENCE_CHART)


def rating_experience_points(
    summary: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Return each driver in the experience chart, with the fitted rating for their status."""
    points = summary.select(
        "driver_id", "active_status", "experience_years", "avg_rating_rides"
    )
    if lines is None:
        points = checkpoint(points)
    fitted = with_fitted_values(points, lines=lines, **_EXPERIENCE_CHART)
    return rename_columns(fitted, {"fitted": "fitted_rating"})
