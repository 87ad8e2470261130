"""Streaming jobs that clean and deduplicate ride records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.columns import summarise
from kerbside.plans.cleaning import clean_rides
from kerbside.plans.enrichment import with_measures
from kerbside.rules import PROMO_RULES, PromoRules
from kerbside.schemas import RAW_RIDES, STAGED_RIDES, to_ddl
from kerbside.session import session_settings
from kerbside.sources.store import TableStore
from kerbside.streaming.sinks import stream_into_store, create_stream_writer

CLEANED_RIDES_TABLE = "cleaned_rides"
DISTINCT_RECORDS_TABLE = "distinct_ride_records"

CLEANED_SCHEMA = {
    **RAW_RIDES,
    "date": "date",
    "speed_kmh": "double",
    "revenue_per_min": "double",
    "long_ride": "boolean",
    "discount_amount": "double",
}

# Deduplication key: records that match on all of these columns are duplicates.
RECORD_COLUMNS = ("sent_at", *STAGED_RIDES)

# Keep state on executor disks instead of the JVM heap, with changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_cleaning(
    raw_rides: DataFrame,
    output_dir: str,
    rules: PromoRules = PROMO_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Clean raw rides, add derived measures and append them to a Parquet table.

    The query is stateless and needs no shuffle. Spark's file sink tracks committed files in its
    metadata log, so replaying a batch does not create duplicates.
    """
    cleaned = with_measures(clean_rides(raw_rides), rules)
    writer = create_stream_writer(cleaned, output_dir, CLEANED_RIDES_TABLE, every)
    return writer.format("parquet").start(f"{output_dir}/{CLEANED_RIDES_TABLE}")


def cleaned_rides(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rides that `start_cleaning` has written so far."""
    return spark.read.schema(to_ddl(CLEANED_SCHEMA)).parquet(
        f"{output_dir}/{CLEANED_RIDES_TABLE}"
    )


def start_deduplication(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the ride feed, appending each distinct record exactly once.

    Duplicates can arrive arbitrarily late, so there is no watermark and state is never evicted.

    `dropDuplicates` would shuffle all copies of a record to one task, whereas partial aggregation
    combines them before the shuffle. A record is new if it was first seen in the current batch.
    """
    records = feed.select(*RECORD_COLUMNS)
    store = TableStore(feed.sparkSession, output_dir)
    if DISTINCT_RECORDS_TABLE not in store:
        store.declare(DISTINCT_RECORDS_TABLE, like=records)
        store.commit()

    # In a stream this is the batch timestamp, which is checkpointed and so stable across replays.
    timestamped = records.withColumn("batch_time", current_timestamp())
    batch_times = summarise(
        timestamped,
        RECORD_COLUMNS,
        earliest="min(batch_time)",
        latest="max(batch_time)",
    )
    new_records = batch_times.filter("earliest = latest").select(*RECORD_COLUMNS)
    with session_settings(feed.sparkSession, _ROCKSDB_STATE_CONFIG):
        return stream_into_store(
            new_records, output_dir, DISTINCT_RECORDS_TABLE, _append_records, every
        )


def _append_records(store: TableStore, records: DataFrame) -> None:
    store.append(DISTINCT_RECORDS_TABLE, records)
