"""Streaming jobs that load the ride feed using the same merge logic as the batch jobs.

Processed records are tracked in the stored tables rather than in streaming state, so there is no
watermark, late data is never dropped, and a batch job can take over at any time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.plans import star
from kerbside.plans.daily_revenue import (
    FEED_REVENUE,
    apply_ride_feed,
    init_feed_revenue,
)
from kerbside.plans.feeds import merge_rides
from kerbside.plans.warehouse import BY_MONTH, REJECTED_RIDES, write_drivers
from kerbside.rules import GEOGRAPHY, PROMO_RULES, Geography, PromoRules
from kerbside.schemas import STAGED_RIDES, VERSION_ORDER
from kerbside.sources.store import TableStore
from kerbside.streaming.sinks import stream_into_store


def start_fact_load(
    feed: DataFrame,
    drivers: DataFrame,
    output_dir: str,
    rules: PromoRules = PROMO_RULES,
    geography: Geography = GEOGRAPHY,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of the ride feed into the star schema in `output_dir`.

    If the star schema doesn't exist, initialise it with an empty fact table. The driver dimension
    is then seeded from the staged `drivers`, unless it already exists.
    """
    store = TableStore(feed.sparkSession, output_dir)
    if star.FACT not in store:
        if star.DIM_DRIVERS not in store:
            write_drivers(store, drivers)
        store.declare(
            star.FACT, star.fact_rides(feed, rules, keep=VERSION_ORDER), BY_MONTH
        )
        store.declare(
            REJECTED_RIDES, feed.select(*STAGED_RIDES).withColumn("reasons", lit(""))
        )
        for table_name, dimension in star.build_ride_dimensions(
            feed, rules, geography
        ).items():
            store.declare(table_name, dimension)
        store.commit()
    apply_batch = partial(merge_rides, rules=rules, geography=geography)
    return stream_into_store(feed, output_dir, star.FACT, apply_batch, every)


def start_daily_revenue(
    feed: DataFrame,
    output_dir: str,
    rules: PromoRules = PROMO_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the feed's ride counts and revenue by day and city in the `FEED_REVENUE` table."""
    store = TableStore(feed.sparkSession, output_dir)
    if FEED_REVENUE not in store:
        init_feed_revenue(store, feed)
        store.commit()
    apply_batch = partial(apply_ride_feed, rules=rules)
    return stream_into_store(feed, output_dir, FEED_REVENUE, apply_batch, every)
