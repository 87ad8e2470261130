"""Hourly data quality metrics for the ride feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.dates import hour_start
from kerbside.operators.columns import summarise
from kerbside.operators.constraints import any_null_sql
from kerbside.plans.star import FACT_KEYS, UNKNOWN_DRIVER, with_driver_rejection_reason
from kerbside.schemas import RIDE_MEASURES
from kerbside.sources.store import TableStore
from kerbside.streaming.sinks import stream_into_store

FEED_HEALTH_TABLE = "feed_health"
LATE_AFTER_SECONDS = 3600


def start_feed_health(
    feed: DataFrame,
    drivers: DataFrame,
    output_dir: str,
    late_after: float = LATE_AFTER_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of record counts, validation failures and delays by arrival hour.

    Each batch's counts are added to the stored totals, so the current hour is visible immediately
    and late data for earlier hours is still counted.
    """
    store = TableStore(feed.sparkSession, output_dir)
    if FEED_HEALTH_TABLE not in store:
        unvalidated = feed.withColumn("driver_fault", lit(""))
        store.declare(
            FEED_HEALTH_TABLE, like=_aggregate_hourly_counts(unvalidated, late_after)
        )
        store.commit()
    apply_batch = partial(_merge_batch_counts, drivers=drivers, late_after=late_after)
    return stream_into_store(feed, output_dir, FEED_HEALTH_TABLE, apply_batch, every)


def _aggregate_hourly_counts(arrivals: DataFrame, late_after: float) -> DataFrame:
    with_delay = arrivals.withColumns(
        {
            "hour_start": hour_start("received_at"),
            "delay": expr("CAST(received_at - sent_at AS decimal(18,6))"),
        }
    )
    return summarise(
        with_delay,
        ["hour_start"],
        n_arrivals="count(*)",
        n_missing_key=f"count_if({any_null_sql(FACT_KEYS)})",
        n_unknown_driver=f"count_if(driver_fault = '{UNKNOWN_DRIVER}')",
        n_missing_measure=f"count_if({any_null_sql(RIDE_MEASURES)})",
        n_late=f"count_if(delay > {late_after})",
        max_delay_seconds="double(max(delay))",
    )


def _merge_batch_counts(
    store: TableStore, batch: DataFrame, drivers: DataFrame, late_after: float
) -> None:
    batch_counts = _aggregate_hourly_counts(
        with_driver_rejection_reason(batch, drivers), late_after
    )
    sum_exprs = {
        name: f"sum({name})" for name in batch_counts.columns if name.startswith("n_")
    }
    # The table grows by only one row per hour, so a full overwrite is cheap.
    merged_counts = summarise(
        store.read(FEED_HEALTH_TABLE).unionByName(batch_counts),
        ["hour_start"],
        **sum_exprs,
        max_delay_seconds="max(max_delay_seconds)",
    )
    store.replace(FEED_HEALTH_TABLE, merged_counts)
