"""The analysis table: cleaned rides enriched with driver attributes and derived measures.

Exploratory analysis does not enforce key constraints. Rides are left-joined to drivers with a
null-safe join, so duplicate driver ids fan out the matching rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions import measures
from kerbside.functions.dates import iso_week, weekday_label
from kerbside.operators.columns import rename_columns
from kerbside.operators.constraints import find_duplicate_keys
from kerbside.operators.joins import (
    join_all_matches,
    join_sparse_lookup,
    join_lookup,
    ensure_size_estimate,
)
from kerbside.plans.cleaning import clean_drivers, clean_rides
from kerbside.rules import LONG_RIDE_KM, PROMO_RULES, PromoRules

DRIVER_KEY = ["driver_id"]
WEIGHT_COLUMN = "n_joined"


def with_measures(
    rides: DataFrame,
    rules: PromoRules = PROMO_RULES,
    long_ride_km: float = LONG_RIDE_KM,
) -> DataFrame:
    """Add speed, revenue per minute, the long-ride flag and the discount to cleaned rides."""
    return rides.withColumns(
        {
            "speed_kmh": measures.speed_kmh("distance_km", "duration_min"),
            "revenue_per_min": measures.revenue_per_min("fare", "duration_min"),
            "long_ride": measures.long_ride("distance_km", long_ride_km),
            "discount_amount": measures.discount_amount("fare", "promo_code", rules),
        }
    )


def join_rides_with_drivers(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Join rides to drivers, renaming their `city` columns to `ride_city` and `driver_city`."""
    return join_all_matches(
        rename_columns(rides, {"city": "ride_city"}),
        rename_columns(drivers, {"city": "driver_city"}),
        DRIVER_KEY,
    )


def enrich_rides(
    rides: DataFrame,
    drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    long_ride_km: float = LONG_RIDE_KM,
) -> DataFrame:
    """Clean and join raw rides and drivers, then add the measures, weekday and ISO week."""
    joined = join_rides_with_drivers(clean_rides(rides), clean_drivers(drivers))
    calendar_columns = {
        "weekday": weekday_label("date"),
        "week_number": iso_week("date"),
    }
    return with_measures(joined, rules, long_ride_km).withColumns(calendar_columns)


def build_weighted_rides(
    rides: DataFrame,
    drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    long_ride_km: float = LONG_RIDE_KM,
) -> DataFrame:
    """Build a cheaper alternative to `enrich_rides` for queries that need no driver columns.

    Each ride appears once, weighted by its row count in the analysis table (`n_joined`). Only
    duplicate driver ids are looked up, so the lookup can be broadcast even when the driver table
    is far too large. Its size does not depend on how often an id repeats.
    """
    duplicate_keys = ensure_size_estimate(find_duplicate_keys(drivers, DRIVER_KEY))
    cleaned = rename_columns(clean_rides(rides), {"city": "ride_city"})
    joined = join_sparse_lookup(cleaned, duplicate_keys, DRIVER_KEY, null_safe=True)
    weighted = joined.withColumn(WEIGHT_COLUMN, expr("coalesce(n_rows, 1)")).drop(
        "n_rows"
    )
    return with_measures(weighted, rules, long_ride_km)


def replicate_rides_by_weight(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Replicate cleaned rides to match the analysis table's fan-out, without driver columns."""
    duplicate_keys = ensure_size_estimate(find_duplicate_keys(drivers, DRIVER_KEY))
    driver_ids = drivers.select(*DRIVER_KEY)
    duplicate_rows = ensure_size_estimate(
        join_lookup(driver_ids, duplicate_keys, DRIVER_KEY, "left_semi", null_safe=True)
    )
    return join_all_matches(clean_rides(rides), duplicate_rows, DRIVER_KEY)


def get_weight_column(rides: DataFrame) -> str | None:
    """Return the weight column name from `build_weighted_rides`, or None for unweighted rides."""
    return WEIGHT_COLUMN if WEIGHT_COLUMN in rides.columns else None
