"""SCD Type 2 driver history, stored separately from the driver dimension.

A late-arriving record can split a past version or make the next one redundant. A ledger therefore
keeps all records, and versions are recomputed only for the drivers a feed affects. Applying feeds
is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbside.operators.columns import drop_null_keys, union_by_name
from kerbside.operators.joins import join_lookup, join_on, ensure_size_estimate
from kerbside.operators.ranking import with_position
from kerbside.operators.versions import get_latest_records, compute_upserts
from kerbside.schemas import STAGED_DRIVERS, VERSION_ORDER
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore

DRIVER_HISTORY = "driver_history"
LEDGER = "driver_history_ledger"

_TRACKED_COLUMNS = [name for name in STAGED_DRIVERS if name != "driver_id"]
_EVENT_KEY = ["driver_id", "sent_at"]
_VERSION_KEY = ["driver_id", "version"]
_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def init_history(store: TableStore, drivers: DataFrame) -> None:
    """Create version 1, with unbounded validity, for each staged driver with an id and a name."""
    valid_drivers = drop_null_keys(drivers, ["driver_id", "name"])
    initial_version = [
        "1L AS version",
        f"{_NULL_TIMESTAMP} AS valid_from",
        f"{_NULL_TIMESTAMP} AS valid_to",
    ]
    null_metadata = [
        f"{_NULL_TIMESTAMP} AS sent_at",
        "CAST(NULL AS bigint) AS arrival_id",
    ]
    store.replace(
        DRIVER_HISTORY,
        valid_drivers.selectExpr("driver_id", *initial_version, *_TRACKED_COLUMNS),
    )
    store.replace(LEDGER, valid_drivers.selectExpr(*STAGED_DRIVERS, *null_metadata))


def apply_driver_feed(store: TableStore, feed: DataFrame) -> None:
    """Apply rows with an id and a name, keeping the highest arrival id per driver and `sent_at`."""
    valid_rows = drop_null_keys(feed, ["driver_id", "name"]).select(
        *STAGED_DRIVERS, *VERSION_ORDER
    )
    changes = compute_upserts(
        store.read(LEDGER), valid_rows, _EVENT_KEY, ["arrival_id"]
    )
    store.append(LEDGER, changes.drop("previous"))
    affected_ids = ensure_size_estimate(changes.select("driver_id").distinct())

    def read_affected_rows(table_name: str, spread_by: str) -> DataFrame:
        df = store.read(table_name)
        return join_lookup(
            df, affected_ids, ["driver_id"], "left_semi", spread_by=spread_by
        )

    records = get_latest_records(
        read_affected_rows(LEDGER, "arrival_id"), _EVENT_KEY, ["arrival_id"]
    )
    versions = materialize(_drop_unchanged_records(records))
    existing_keys = read_affected_rows(DRIVER_HISTORY, "version").select(*_VERSION_KEY)
    obsolete_keys = join_on(
        existing_keys, versions.select(*_VERSION_KEY), _VERSION_KEY, "left_anti"
    )
    store.upsert(
        DRIVER_HISTORY,
        union_by_name([versions, obsolete_keys]),
        _VERSION_KEY,
        keep="name IS NOT NULL",
    )


def _drop_unchanged_records(records: DataFrame) -> DataFrame:
    """Drop consecutive duplicates and assign versions, keeping each driver's rows distributed."""
    numbered = with_position(records, ["sent_at"], by=["driver_id"])
    join_keys = ["driver_id", "position"]
    tracked_struct = f"struct({', '.join(_TRACKED_COLUMNS)})"
    previous_records = numbered.selectExpr(
        "driver_id", "position + 1 AS position", f"{tracked_struct} AS before"
    )
    changes = join_on(numbered, previous_records, join_keys, "left").filter(
        f"NOT before <=> {tracked_struct}"
    )
    numbered = with_position(
        changes.drop("position", "before"), ["sent_at"], by=["driver_id"]
    )
    next_versions = numbered.selectExpr(
        "driver_id", "position - 1 AS position", "sent_at AS valid_to"
    )
    return join_on(numbered, next_versions, join_keys, "left").selectExpr(
        "driver_id",
        "position AS version",
        "sent_at AS valid_from",
        "valid_to",
        *_TRACKED_COLUMNS,
    )
