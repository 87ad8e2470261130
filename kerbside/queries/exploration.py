"""Exploratory data analysis of the raw inputs: enriched rides, summaries and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import charts, enrichment, report, summaries
from kerbside.queries._inputs import open_output_store, read_raw_inputs


def rides_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw rides to their driver records, without cleaning."""
    return enrichment.join_rides_with_drivers(*read_raw_inputs(spark, data_dir))


def enrich_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rides enriched with driver attributes and derived metrics."""
    return enrichment.enrich_rides(*read_raw_inputs(spark, data_dir))


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profile, summary and chart tables, and return the headline metrics."""
    store = open_output_store(spark, output_dir)
    report.write_report(store, *read_raw_inputs(spark, data_dir))
    return report.read_report_headlines(store)


def rides_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per city, ranked by descending count."""
    return summaries.rides_by_city(_read_weighted_rides(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ride metrics per city. A mean is null if any of its inputs is null."""
    return summaries.city_summary(_read_weighted_rides(spark, data_dir))


def city_summary_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city summary ignoring nulls, so large cities still get non-null means."""
    return summaries.city_summary(
        _read_weighted_rides(spark, data_dir), skip_nulls=True
    )


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count, mean metrics and total discount per promo code."""
    return summaries.promo_summary(_read_weighted_rides(spark, data_dir))


def promo_summary_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promo summary ignoring nulls, so popular codes still get non-null totals."""
    return summaries.promo_summary(
        _read_weighted_rides(spark, data_dir), skip_nulls=True
    )


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count and mean metrics per weekday, ignoring nulls in the means."""
    return summaries.summarize_by_weekday(
        _read_weighted_rides(spark, data_dir), skip_nulls=True
    )


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's attributes, ride count and mean fare, rating and distance."""
    return summaries.driver_summary(*read_raw_inputs(spark, data_dir))


def top_drivers_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by mean fare."""
    return summaries.top_drivers_by_fare(driver_summary(spark, data_dir))


def city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities in ascending order by each of five metrics."""
    return summaries.city_rankings(
        summaries.city_measures(_read_weighted_rides(spark, data_dir))
    )


def promo_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank promo codes in ascending order by each of four metrics."""
    return summaries.promo_rankings(
        summaries.promo_measures(_read_weighted_rides(spark, data_dir))
    )


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per distinct customer rating."""
    return charts.rating_counts(_read_weighted_rides(spark, data_dir))


def ride_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of distance, duration and fare."""
    return charts.ride_histograms(_read_weighted_rides(spark, data_dir))


def rides_per_driver_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin histogram of ride counts per driver."""
    return charts.rides_per_driver_histogram(driver_summary(spark, data_dir))


def fare_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate least-squares regressions of fare on distance and on duration."""
    return charts.fare_trend_lines(_read_weighted_rides(spark, data_dir))


def fare_trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for both fare charts, with their fitted fares."""
    rides = enrichment.replicate_rides_by_weight(*read_raw_inputs(spark, data_dir))
    return charts.fare_trend_points(rides, fare_trend_lines(spark, data_dir))


def rating_experience_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mean driver rating on years of experience for each status."""
    return charts.rating_experience_fit(driver_summary(spark, data_dir))


def rating_experience_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver data points for the experience chart, with ratings fitted per status."""
    return charts.rating_experience_points(driver_summary(spark, data_dir))


def _read_weighted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.build_weighted_rides(*read_raw_inputs(spark, data_dir))
