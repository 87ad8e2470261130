"""Clean rides and drivers, and export the results for the warehouse.

Cleaning never drops rows. Duplicates and null keys are reported by the quality checks and rejected
during staging.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StringType

from kerbside.functions.dates import parse_month_day_year
from kerbside.functions.numbers import finite
from kerbside.operators.columns import (
    clean_names,
    columns_of_type,
    fill_missing_category,
    map_columns,
    parse_date,
    clean_text_columns,
)
from kerbside.rules import NO_PROMO
from kerbside.schemas import DRIVER_MEASURES, RIDE_MEASURES
from kerbside.session import run_concurrently
from kerbside.sources.deliveries import Delivery
from kerbside.sources.exports import export_clean_csv
from kerbside.sources.store import TableStore

CLEAN_RIDES = "rides_clean"
CLEAN_DRIVERS = "drivers_clean"
REFUSED_RIDE_FILES = "refused_ride_files"
REFUSED_DRIVER_FILES = "refused_driver_files"


def recode_rides(rides: DataFrame) -> DataFrame:
    """Parse the date and fill missing promo codes with `NO_PROMO`."""
    return fill_missing_category(parse_date(rides, "date"), "promo_code", NO_PROMO)


def clean_rides(rides: DataFrame) -> DataFrame:
    """Apply `recode_rides` and set NaN and infinite measures to null. Text is not normalized."""
    return map_columns(recode_rides(rides), RIDE_MEASURES, finite)


def prepare_rides_for_export(rides: DataFrame) -> DataFrame:
    """Convert raw ride dates to ISO format and set non-finite measures to null.

    Unparseable dates are left unchanged for staging to validate.
    """
    with_iso_dates = rides.withColumn(
        "date", coalesce(parse_month_day_year("date").cast("string"), "date")
    )
    return map_columns(with_iso_dates, RIDE_MEASURES, finite)


def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Set NaN and infinite measures to null. Text is not normalized."""
    return map_columns(drivers, DRIVER_MEASURES, finite)


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim string columns and convert empty strings and `NA` to null, matching the CSV reader."""
    return clean_text_columns(df, columns_of_type(df, StringType))


def export_rides(store: TableStore, delivery: Delivery) -> DataFrame:
    """Write a delivery's cleaned rides and rejected-file list, then read back the export."""
    return _export(store, delivery, recode_rides, CLEAN_RIDES, REFUSED_RIDE_FILES)


def export_drivers(store: TableStore, delivery: Delivery) -> DataFrame:
    """Write a delivery's cleaned drivers and rejected-file list, then read back the export."""
    return _export(store, delivery, clean_drivers, CLEAN_DRIVERS, REFUSED_DRIVER_FILES)


def _export(
    store: TableStore,
    delivery: Delivery,
    clean_fn: Callable[[DataFrame], DataFrame],
    export_name: str,
    rejected_table: str,
) -> DataFrame:
    exported, _ = run_concurrently(
        store.spark,
        lambda: export_clean_csv(
            clean_fn(clean_names(delivery.records())), store, export_name
        ),
        lambda: store.replace(rejected_table, delivery.refused_files()),
    )
    return exported
