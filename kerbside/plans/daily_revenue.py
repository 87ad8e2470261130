"""Rides and revenue per day and city, updated incrementally for late and corrected rides.

A correction must retract the previous version's contribution, so the versions already counted are
kept in an append-only ledger, and each feed is converted to signed deltas. Only the affected days
and cities are recomputed.

Rides are included if they have an id, a city and a date; drivers aren't validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbside.functions.columns import alias_expressions
from kerbside.functions.measures import rounded_discount
from kerbside.operators.columns import drop_null_keys, union_by_name
from kerbside.operators.versions import (
    apply_total_deltas,
    compute_upserts,
    aggregate_totals,
    compute_total_deltas,
)
from kerbside.rules import PROMO_RULES, PromoRules
from kerbside.schemas import VERSION_ORDER
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize
from kerbside.sources.store import Partitioning, TableStore

DAILY_REVENUE = "daily_revenue"
LEDGER = "daily_revenue_ledger"
# Feed-only variant, without staging. It needs separate tables, as corrections retract other rows.
FEED_REVENUE = "feed_daily_revenue"
FEED_LEDGER = "feed_daily_revenue_ledger"

_GROUP_COLUMNS = ["date", "city"]
_MEASURES = ["fare", "discount"]
_BY_YEAR = Partitioning("ride_year", "year(date)")


def write_daily_revenue(
    store: TableStore, staged: DataFrame, rules: PromoRules = PROMO_RULES
) -> None:
    """Fully refresh the table from staged rides, and truncate the ledger of applied feeds."""
    store.replace(
        DAILY_REVENUE,
        aggregate_totals(
            _prepare_revenue_rows(staged, rules), _GROUP_COLUMNS, _MEASURES
        ),
        _BY_YEAR,
    )
    if LEDGER in store:
        store.replace(LEDGER, store.read(LEDGER).limit(0))


def init_feed_revenue(store: TableStore, feed: DataFrame) -> None:
    """Create an empty `FEED_REVENUE` table if it doesn't exist."""
    store.declare(
        FEED_REVENUE,
        aggregate_totals(
            _prepare_revenue_rows(feed, PROMO_RULES), _GROUP_COLUMNS, _MEASURES
        ),
        _BY_YEAR,
    )


def apply_ride_feed(
    store: TableStore,
    feed: DataFrame,
    staged: DataFrame | None = None,
    rules: PromoRules = PROMO_RULES,
) -> DataFrame:
    """Apply a feed to the table, and return the days and cities whose ride count or fares changed.

    To update `DAILY_REVENUE`, pass the `staged` rides it was built from; only the feed's ids are
    looked up in them. Otherwise `FEED_REVENUE` is updated. A day and city with no remaining rides
    is deleted.
    """
    table, ledger = (
        (FEED_REVENUE, FEED_LEDGER) if staged is None else (DAILY_REVENUE, LEDGER)
    )
    incoming = _prepare_revenue_rows(feed, rules)
    store.declare(ledger, like=incoming)
    existing = store.read(ledger)
    if staged is None:
        init_feed_revenue(store, feed)
    else:
        existing = union_by_name([existing, _prepare_revenue_rows(staged, rules)])
    changes = compute_upserts(existing, incoming, ["ride_id"], VERSION_ORDER)

    def update_totals() -> DataFrame:
        deltas = compute_total_deltas(changes, _GROUP_COLUMNS, _MEASURES)
        totals = materialize(
            apply_total_deltas(store.read(table), deltas, _GROUP_COLUMNS, _MEASURES)
        )
        store.upsert(table, totals.drop("previous"), _GROUP_COLUMNS, keep="n_rows > 0")
        return totals

    totals, _ = run_concurrently(
        store.spark,
        update_totals,
        lambda: store.append(ledger, changes.drop("previous")),
    )
    before_after_cols = alias_expressions(
        n_rides_before="coalesce(previous.n_rows, 0)",
        n_rides_after="n_rows",
        fare_before="coalesce(previous.total_fare, 0)",
        fare_after="coalesce(total_fare, 0)",
    )
    return totals.select(*_GROUP_COLUMNS, *before_after_cols).filter(
        "n_rides_before != n_rides_after OR fare_before != fare_after"
    )


def read_daily_totals(store: TableStore, table: str = DAILY_REVENUE) -> DataFrame:
    """Read a revenue table without its internal columns. A total is null if all its inputs are."""
    return store.read(table).selectExpr(
        *_GROUP_COLUMNS, "n_rows AS n_rides", "total_fare", "total_discount"
    )


def _prepare_revenue_rows(rides: DataFrame, rules: PromoRules) -> DataFrame:
    version_cols = [name for name in VERSION_ORDER if name in rides.columns]
    discount = alias_expressions(discount=rounded_discount("fare", "promo_code", rules))
    valid_rides = drop_null_keys(rides, ["ride_id", *_GROUP_COLUMNS])
    return valid_rides.select(
        "ride_id", *_GROUP_COLUMNS, "fare", *discount, *version_cols
    )
