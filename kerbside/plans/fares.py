"""Compact chart datasets relating fare to distance and duration in staged rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.operators.columns import drop_null_keys, rename_columns
from kerbside.operators.histograms import grid_counts
from kerbside.operators.regression import two_predictor_fit
from kerbside.operators.sampling import sample_per_group
from kerbside.rules import NO_PROMO

TARIFF_COLUMNS = ("distance_km", "duration_min", "fare")


def compute_fare_distance_density(
    rides: DataFrame, bin_width_km: int = 2, bin_width_usd: int = 5
) -> DataFrame:
    """Compute a 2D histogram of rides by distance and fare."""
    bin_counts = grid_counts(
        rides, {"distance_km": bin_width_km, "fare": bin_width_usd}
    )
    return bin_counts.toDF("distance_from", "fare_from", "n_rides")


def scatter_sample(
    rides: DataFrame, rides_per_city: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample stratified by city, with each ride's sampling `weight`."""
    columns = ["city", *TARIFF_COLUMNS]
    eligible = drop_null_keys(rides, columns).select("ride_id", *columns)
    return sample_per_group(eligible, ["city"], "ride_id", rides_per_city, seed)


def fit_city_tariffs(rides: DataFrame, min_rides: int = 30) -> DataFrame:
    """Fit each city's base fare and rates per kilometre and minute on undiscounted rides."""
    full_price_rides = drop_null_keys(rides, ["city"]).filter(
        col("promo_code") == NO_PROMO
    )
    fits = two_predictor_fit(
        full_price_rides, *TARIFF_COLUMNS, by=["city"], min_rows=min_rides
    )
    aliases = {
        "intercept": "base_fare",
        "first_slope": "per_km",
        "second_slope": "per_min",
    }
    return rename_columns(fits, aliases)
