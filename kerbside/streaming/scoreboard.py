"""A driver scoreboard, updated incrementally from the ride and driver feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.columns import drop_null_keys, union_by_name
from kerbside.operators.joins import join_on
from kerbside.operators.versions import (
    apply_total_deltas,
    filter_by_incoming_keys,
    get_latest_records,
    compute_upserts,
    aggregate_totals,
    compute_total_deltas,
)
from kerbside.schemas import VERSION_ORDER
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore
from kerbside.streaming.sinks import stream_into_store

SCOREBOARD_TABLE = "driver_scoreboard"
RIDE_LEDGER_TABLE = "scoreboard_ride_ledger"
DRIVER_LEDGER_TABLE = "scoreboard_driver_ledger"

_KEY = ["driver_id"]
_MEASURES = ["fare", "rating"]
_DRIVER_ATTRIBUTES = ["name", "active_status"]
_RIDE_COLUMNS = ["ride_id", *_KEY, *_MEASURES, *VERSION_ORDER]
_DRIVER_COLUMNS = [*_KEY, *_DRIVER_ATTRIBUTES, *VERSION_ORDER]


def start_scoreboard(
    ride_feed: DataFrame,
    driver_feed: DataFrame,
    staged_drivers: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each driver's ride count, total fare, average rating and latest name.

    The feeds are unioned instead of joined, so a ride is counted immediately and the driver's name
    is filled in when it arrives. Ledger tables track the record versions already applied.
    """
    rides = drop_null_keys(ride_feed, ["ride_id", *_KEY]).select(*_RIDE_COLUMNS)
    drivers = drop_null_keys(driver_feed, [*_KEY, "name"]).select(*_DRIVER_COLUMNS)
    store = TableStore(ride_feed.sparkSession, output_dir)
    if SCOREBOARD_TABLE not in store:
        null_attributes = dict.fromkeys(_DRIVER_ATTRIBUTES, lit(None).cast("string"))
        store.declare(
            SCOREBOARD_TABLE,
            like=aggregate_totals(rides, _KEY, _MEASURES).withColumns(null_attributes),
        )
        store.declare(RIDE_LEDGER_TABLE, like=rides)
        store.declare(DRIVER_LEDGER_TABLE, like=drivers)
        store.commit()
    apply_batch = partial(_update_scoreboard, staged_drivers=staged_drivers)
    return stream_into_store(
        union_by_name([rides, drivers]),
        output_dir,
        SCOREBOARD_TABLE,
        apply_batch,
        every,
    )


def read_scoreboard(store: TableStore) -> DataFrame:
    """Read the scoreboard, which has one row per driver with at least one ride."""
    return store.read(SCOREBOARD_TABLE).selectExpr(
        *_KEY,
        *_DRIVER_ATTRIBUTES,
        "n_rows AS n_rides",
        "total_fare",
        "try_divide(double(total_rating), n_rating) AS avg_rating",
    )


def _update_scoreboard(
    store: TableStore, arrivals: DataFrame, staged_drivers: DataFrame
) -> None:
    """Upsert scoreboard rows for drivers whose rides or driver record changed in this batch."""

    def append_changes(
        ledger_table: str, incoming: DataFrame, key: list[str]
    ) -> DataFrame:
        changes = compute_upserts(
            store.read(ledger_table), incoming, key, VERSION_ORDER
        )
        store.append(ledger_table, changes.drop("previous"))
        return changes

    rides = arrivals.filter("ride_id IS NOT NULL").select(*_RIDE_COLUMNS)
    drivers = arrivals.filter("ride_id IS NULL").select(*_DRIVER_COLUMNS)
    ride_changes, driver_changes = run_concurrently(
        store.spark,
        lambda: append_changes(RIDE_LEDGER_TABLE, rides, ["ride_id"]),
        lambda: append_changes(DRIVER_LEDGER_TABLE, drivers, _KEY),
    )
    deltas = compute_total_deltas(ride_changes, _KEY, _MEASURES)
    deltas = deltas.join(driver_changes.select(*_KEY), _KEY, "full")
    totals = materialize(
        apply_total_deltas(store.read(SCOREBOARD_TABLE), deltas, _KEY, _MEASURES)
    )

    driver_versions = union_by_name(
        [
            store.read(DRIVER_LEDGER_TABLE),
            staged_drivers.select(*_KEY, *_DRIVER_ATTRIBUTES),
        ]
    )
    latest_drivers = get_latest_records(
        filter_by_incoming_keys(driver_versions, totals, _KEY), _KEY, VERSION_ORDER
    )
    updates = join_on(
        totals.drop("previous"),
        latest_drivers.select(*_KEY, *_DRIVER_ATTRIBUTES),
        _KEY,
        "left",
    )
    store.upsert(SCOREBOARD_TABLE, updates, _KEY, keep="n_rows > 0")
