"""Streaming jobs that process all available input files and then stop.

When rerun with the same `output_dir`, a job processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.daily_revenue import FEED_REVENUE, read_daily_totals
from kerbside.plans.star import FACT
from kerbside.sources.scratch import create_scratch_folder
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table, stream_table
from kerbside.streaming import cleaning, feed_health, scoreboard, warehouse


def stream_clean_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming raw rides and add derived measures; return the cleaned table."""
    output_dir = output_dir or create_scratch_folder(spark)
    rides = stream_table(spark, data_dir, "rides_raw")
    cleaning.start_cleaning(rides, output_dir).awaitTermination()
    return cleaning.cleaned_rides(spark, output_dir)


def stream_dedup_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ride feed, keeping every correction; return the distinct records."""
    output_dir = output_dir or create_scratch_folder(spark)
    cleaning.start_deduplication(
        _read_ride_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return TableStore(spark, output_dir).read(cleaning.DISTINCT_RECORDS_TABLE)


def stream_load_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ride feed into the star schema; return the fact table with `sent_at`."""
    output_dir = output_dir or create_scratch_folder(spark)
    drivers = read_table(spark, data_dir, "drivers_staged")
    warehouse.start_fact_load(
        _read_ride_stream(spark, data_dir), drivers, output_dir
    ).awaitTermination()
    return TableStore(spark, output_dir).read(FACT).drop("arrival_id", "origin")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return daily totals per city, including corrections and late-arriving rides."""
    output_dir = output_dir or create_scratch_folder(spark)
    warehouse.start_daily_revenue(
        _read_ride_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return read_daily_totals(TableStore(spark, output_dir), FEED_REVENUE)


def stream_driver_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the driver scoreboard from both feeds, regardless of arrival order."""
    output_dir = output_dir or create_scratch_folder(spark)
    scoreboard.start_scoreboard(
        _read_ride_stream(spark, data_dir),
        stream_table(spark, data_dir, "driver_feed"),
        read_table(spark, data_dir, "drivers_staged"),
        output_dir,
    ).awaitTermination()
    return scoreboard.read_scoreboard(TableStore(spark, output_dir))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return hourly data quality and latency metrics for the ride feed."""
    output_dir = output_dir or create_scratch_folder(spark)
    feed = _read_ride_stream(spark, data_dir)
    drivers = read_table(spark, data_dir, "drivers_staged")
    feed_health.start_feed_health(feed, drivers, output_dir).awaitTermination()
    return TableStore(spark, output_dir).read(feed_health.FEED_HEALTH_TABLE)


def _read_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ride_feed")
