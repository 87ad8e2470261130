"""Statistics and models of the staged rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.models import drivers as driver_models
from kerbside.models import fares as fare_models
from kerbside.models import ratings as rating_models
from kerbside.operators.correlation import correlations
from kerbside.plans import active_drivers, fares
from kerbside.queries._inputs import open_output_store, staged
from kerbside.schemas import RIDE_MEASURES
from kerbside.sources.tables import read_table


def fare_distance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of fare against distance for plotting."""
    return fares.compute_fare_distance_density(_rides(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 rides per city for scatter plots."""
    return fares.scatter_sample(_rides(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of distance, duration, fare and rating."""
    return correlations(_rides(spark, data_dir), RIDE_MEASURES)


def city_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's base fare and per-kilometre and per-minute rates from its rides."""
    return fares.fit_city_tariffs(_rides(spark, data_dir))


def approx_active_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches per city and estimate distinct drivers by day, month and year."""
    store = open_output_store(spark, output_dir)
    sketches = active_drivers.build_daily_sketches(_rides(spark, data_dir))
    store.replace(active_drivers.DAILY_SKETCHES, sketches)
    return active_drivers.estimate_active_drivers(
        store.commit().read(active_drivers.DAILY_SKETCHES)
    )


def robust_fare_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tariff to all rides, robust to outliers from refunds, surges and mistyped fares."""
    return fare_models.robust_fare_fit(_rides(spark, data_dir))


def adjusted_driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust driver ratings for city effects, with shrinkage for drivers with few rides."""
    return driver_models.adjusted_driver_ratings(_rides(spark, data_dir))


def driver_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into four clusters by distance, speed and rating."""
    return driver_models.driver_clusters(_rides(spark, data_dir))


def fare_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a fare model; return its predictions for the held-out rides."""
    return fare_models.train_and_score(
        open_output_store(spark, output_dir), _rides(spark, data_dir)
    )


def low_rating_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a low-rating classifier; return its scores for held-out and unrated rides."""
    return rating_models.train_and_score(
        open_output_store(spark, output_dir), *staged(spark, data_dir)
    )


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides_staged")
