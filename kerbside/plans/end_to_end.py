"""End-to-end pipeline from raw CSV files to the published analytics view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.aggregates import decimal_sum
from kerbside.functions.measures import rounded_discount
from kerbside.operators.columns import summarise
from kerbside.plans import cleaning, staging
from kerbside.plans.view import publish_view
from kerbside.plans.warehouse import build_star
from kerbside.rules import GEOGRAPHY, PROMO_RULES, Geography, PromoRules
from kerbside.schemas import DRIVER_CSV, RIDE_CSV
from kerbside.session import run_concurrently
from kerbside.sources import files
from kerbside.sources.deliveries import open_delivery
from kerbside.sources.store import Partitioning, TableStore


def load_files(
    spark: SparkSession,
    ride_files: str,
    driver_files: str,
    output_dir: str,
    rules: PromoRules = PROMO_RULES,
    geography: Geography = GEOGRAPHY,
    partitioning: Partitioning | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Clean, export, stage and load both inputs, then publish and return the analytics view.

    Each of the three stages commits its tables to the store in `output_dir` with a fingerprint of
    its inputs. Stages with an unchanged fingerprint are skipped, so an interrupted run resumes
    where it stopped, and changed files or rules rerun the dependent stages. `line_breaks` allows
    multiline quoted fields.
    """
    store = TableStore(spark, output_dir)
    input_fingerprint = (
        files.fingerprint(spark, ride_files, driver_files) + "-multiline" * line_breaks
    )

    def export_rides() -> None:
        cleaning.export_rides(
            store, open_delivery(spark, ride_files, RIDE_CSV, line_breaks)
        )

    def export_drivers() -> None:
        cleaning.export_drivers(
            store, open_delivery(spark, driver_files, DRIVER_CSV, line_breaks)
        )

    def stage_rides() -> None:
        staging.load_staging(
            store, store.locations(cleaning.CLEAN_RIDES), staging.RIDES
        )

    def stage_drivers() -> None:
        staging.load_staging(
            store, store.locations(cleaning.CLEAN_DRIVERS), staging.DRIVERS
        )

    if store.notes.get("exported_from") != input_fingerprint:
        run_concurrently(spark, export_rides, export_drivers)
        store.commit(exported_from=input_fingerprint)

    if store.notes.get("staged_from") != input_fingerprint:
        run_concurrently(spark, stage_rides, stage_drivers)
        store.commit(staged_from=input_fingerprint)

    build_fingerprint = repr(
        (
            input_fingerprint,
            sorted(rules.items()),
            sorted(geography.items()),
            partitioning,
        )
    )
    if store.notes.get("star_built_from") != build_fingerprint:
        staged = store.read(staging.RIDES.name), store.read(staging.DRIVERS.name)
        build_star(
            store, *staged, rules, geography, partitioning, built_from=build_fingerprint
        )

    return publish_view(store)


def summarize_load(view: DataFrame, rules: PromoRules = PROMO_RULES) -> DataFrame:
    """Return ride and driver counts, the date range and totals by city and promo code.

    Discounts are recomputed to include values that overflow the fact table's column.
    """
    return summarise(
        view.withColumn("discount", rounded_discount("fare", "promo_code", rules)),
        ["ride_city", "promo_code"],
        n_rides="count(*)",
        n_drivers="count(DISTINCT driver_id)",
        first_date="min(date)",
        last_date="max(date)",
        total_fare=decimal_sum("fare"),
        total_discount=decimal_sum("discount", scale=2),
    )
