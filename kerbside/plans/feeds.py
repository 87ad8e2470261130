"""Incremental updates to the star schema from the ride and driver feeds.

Each feed row is a full record. Rows loaded from a feed keep their `sent_at` and `arrival_id` and
are only replaced by a newer version. Merges are therefore idempotent and independent of batching
and order.

These functions write to the store without committing. The caller publishes the changes with
`commit`, which also refreshes the published views.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, expr, isnull, struct, when

from kerbside.functions.columns import alias_expressions
from kerbside.functions.measures import rounded_discount
from kerbside.functions.text import concat_reasons
from kerbside.operators.columns import union_by_name
from kerbside.operators.joins import count_hot_keys, join_lookup, join_on
from kerbside.operators.versions import (
    get_incoming_keys,
    filter_by_incoming_keys,
    compute_upserts,
)
from kerbside.plans import star
from kerbside.plans.star import DIM_DRIVERS, DIMENSION_KEYS, FACT, HOT_KEYS
from kerbside.plans.view import refresh_views
from kerbside.plans.warehouse import (
    REJECTED_DRIVERS,
    REJECTED_RIDES,
    read_all_drivers,
    validate_rides,
)
from kerbside.rules import GEOGRAPHY, PROMO_RULES, Geography, PromoRules
from kerbside.schemas import STAGED_DRIVERS, VERSION_ORDER
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore

REJECTED_RIDE_ARRIVALS = "rejected_ride_arrivals"
REJECTED_DRIVER_ARRIVALS = "rejected_driver_arrivals"


def merge_rides(
    store: TableStore,
    feed: DataFrame,
    rules: PromoRules = PROMO_RULES,
    geography: Geography = GEOGRAPHY,
) -> None:
    """Upsert the latest valid feed row for each ride into the fact table.

    New cities, promo codes and dates are added to their dimensions, and invalid rows are
    quarantined. Rejected rides that the feed corrects are removed from quarantine. The `origin`
    column records whether a feed `updated` a staged ride or `inserted` a new one.

    Existing data is not rewritten: inserts are appended and updates are stored as an overlay.
    """
    store.after_commit(refresh_views)
    checked_feed = materialize(
        star.with_rejection_reasons(feed, read_all_drivers(store))
    )
    valid_rows = checked_feed.filter("reasons = ''").drop("reasons", "received_at")

    metadata = feed.selectExpr(*VERSION_ORDER, "CAST(NULL AS string) AS origin")
    existing = _add_missing_columns(metadata, store.read(FACT)).select(
        "ride_id", "date", *metadata.columns
    )
    incoming_keys, dimension_values = run_concurrently(
        store.spark,
        lambda: get_incoming_keys(existing, valid_rows, ["ride_id"]),
        lambda: materialize(star.extract_dimension_values(valid_rows)),
    )

    def upsert_fact() -> None:
        changes = compute_upserts(
            existing, valid_rows, ["ride_id"], VERSION_ORDER, incoming_keys
        )
        origin = (
            "if(previous IS NULL, 'inserted', coalesce(previous.origin, 'updated'))"
        )
        with_origin = changes.withColumn("origin", expr(origin))
        inserts = with_origin.filter("previous IS NULL")
        updates = with_origin.filter("previous IS NOT NULL")
        run_concurrently(
            store.spark,
            lambda: store.append(
                FACT, star.fact_rides(inserts, rules, keep=metadata.columns)
            ),
            lambda: store.delete(REJECTED_RIDES, inserts, ["ride_id"]),
        )
        if not updates.isEmpty():
            store.upsert(
                FACT,
                star.fact_rides(updates, rules, keep=metadata.columns),
                ["ride_id"],
            )

    previous_hot_keys = store.read(HOT_KEYS) if HOT_KEYS in store else None
    hot_keys = count_hot_keys(
        valid_rows, list(DIMENSION_KEYS.values()), previous_hot_keys
    )
    dimensions = star.build_ride_dimensions(dimension_values, rules, geography)
    run_concurrently(
        store.spark,
        upsert_fact,
        lambda: _append_to_quarantine(store, REJECTED_RIDE_ARRIVALS, checked_feed),
        lambda: store.replace(HOT_KEYS, hot_keys),
        *(
            partial(_insert_new_dimension_rows, store, name, rows)
            for name, rows in dimensions.items()
        ),
    )
    validate_rides(store, valid_rows, incoming_keys)


def read_fact_with_origin(store: TableStore) -> DataFrame:
    """Read the fact table with `origin`: `inserted`, `updated`, or `kept` if no feed changed it."""
    return store.read(FACT).drop(*VERSION_ORDER).fillna({"origin": "kept"})


def upsert_drivers(store: TableStore, feed: DataFrame) -> None:
    """Upsert the latest feed row for each driver into the dimension. Drivers are never deleted.

    Rows with a null id or name are quarantined instead of applied.
    """
    store.after_commit(refresh_views)
    reasons = concat_reasons(
        null_driver_id=isnull("driver_id"), null_name=isnull("name")
    )
    checked_feed = feed.withColumn("reasons", reasons)
    valid_rows = checked_feed.filter("reasons = ''").select(
        *STAGED_DRIVERS, *VERSION_ORDER
    )
    existing = _add_missing_columns(valid_rows, store.read(DIM_DRIVERS)).select(
        "driver_id", *VERSION_ORDER
    )
    changes = compute_upserts(existing, valid_rows, ["driver_id"], VERSION_ORDER)
    run_concurrently(
        store.spark,
        lambda: store.upsert(DIM_DRIVERS, changes.drop("previous"), ["driver_id"]),
        lambda: store.delete(REJECTED_DRIVERS, changes, ["driver_id"]),
        lambda: _append_to_quarantine(store, REJECTED_DRIVER_ARRIVALS, checked_feed),
    )


def classify_driver_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each driver in `after` with an `outcome` of `inserted`, `updated` or `unchanged`."""
    record = struct(*STAGED_DRIVERS)
    previous_records = before.select("driver_id", *alias_expressions(earlier=record))
    outcome = (
        when(isnull("earlier"), "inserted")
        .when(equal_null(record, "earlier"), "unchanged")
        .otherwise("updated")
    )
    joined = join_on(after, previous_records, ["driver_id"], "left")
    return joined.select(*STAGED_DRIVERS, *alias_expressions(outcome=outcome))


def reprocess_rejected_rides(
    store: TableStore, rules: PromoRules = PROMO_RULES
) -> DataFrame:
    """Move rides rejected only because of a late-arriving driver into the fact table.

    Returns the inserted rides with their driver's name and original rejection `reason`. The city,
    promo code and date dimensions need no update, as they cover all of staging. Rides already in
    the fact table are only removed from quarantine.
    """
    store.after_commit(refresh_views)
    replayable = _find_replayable_rows(store, REJECTED_RIDES, "ride_id")
    existing_ids = filter_by_incoming_keys(
        store.read(FACT).select("ride_id"), replayable, ["ride_id"]
    )
    inserts = materialize(join_on(replayable, existing_ids, ["ride_id"], "left_anti"))
    if not replayable.isEmpty():
        run_concurrently(
            store.spark,
            lambda: store.append(FACT, star.fact_rides(inserts, rules)),
            lambda: store.delete(REJECTED_RIDES, replayable, ["ride_id"]),
        )
        validate_rides(store, inserts)
    discount = rounded_discount("fare", "promo_code", rules).cast("decimal(18,2)")
    return inserts.select(
        "ride_id",
        "driver_id",
        "driver_name",
        *alias_expressions(
            reason="reasons",
            city="city",
            date="date",
            fare="fare",
            discount_amount=discount,
        ),
    )


def replay_rejected_arrivals(
    store: TableStore, rules: PromoRules = PROMO_RULES, geography: Geography = GEOGRAPHY
) -> DataFrame:
    """Merge feed rows quarantined only because of a late-arriving driver.

    The result is the same as loading the drivers first. Returns the rows removed from quarantine.
    """
    replayable = _find_replayable_rows(store, REJECTED_RIDE_ARRIVALS, "arrival_id")
    if not replayable.isEmpty():
        store.delete(REJECTED_RIDE_ARRIVALS, replayable, ["arrival_id"])
        merge_rides(store, replayable.drop("reasons", "driver_name"), rules, geography)
    return replayable


def _find_replayable_rows(
    store: TableStore, quarantine_table: str, key: str
) -> DataFrame:
    """Return rows rejected only for an unknown or unnamed driver who is now in the dimension."""
    candidates = store.read(quarantine_table).filter(
        col("reasons").isin(star.UNKNOWN_DRIVER, star.NAMELESS_DRIVER)
    )
    driver_names = store.read(DIM_DRIVERS).selectExpr(
        "driver_id", "name AS driver_name"
    )
    return materialize(
        join_lookup(candidates, driver_names, ["driver_id"], "inner", spread_by=key)
    )


def _add_missing_columns(template: DataFrame, rows: DataFrame) -> DataFrame:
    """Add any `template` columns missing from `rows`, filled with nulls."""
    return union_by_name([rows, template.limit(0)])


def _insert_new_dimension_rows(
    store: TableStore, dimension: str, rows: DataFrame
) -> None:
    existing = store.read(dimension)
    new_rows = rows.join(existing, DIMENSION_KEYS[dimension], "left_anti")
    store.replace(dimension, existing.unionByName(new_rows).hint("rebalance"))


def _append_to_quarantine(
    store: TableStore, quarantine_table: str, checked_feed: DataFrame
) -> None:
    """Append rows with rejection `reasons` to a quarantine table, skipping existing arrival ids."""
    store.declare(quarantine_table, like=checked_feed)
    rejected = checked_feed.filter("reasons != ''")
    existing = filter_by_incoming_keys(
        store.read(quarantine_table), rejected, ["arrival_id"]
    )
    store.append(quarantine_table, rejected.join(existing, "arrival_id", "left_anti"))
