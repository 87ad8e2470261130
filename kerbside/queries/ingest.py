"""Ingest delivered files into cleaned CSV exports and staging tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.columns import union_with_label
from kerbside.plans import cleaning, end_to_end, staging
from kerbside.queries._inputs import open_output_store, read_raw_inputs
from kerbside.schemas import DRIVER_CSV, RIDE_CSV
from kerbside.session import run_concurrently
from kerbside.sources.deliveries import Delivery
from kerbside.sources.exports import export_clean_csv, export_to_path
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table, get_table_path

_DECLARED = {"ride_csv_lines": RIDE_CSV, "driver_csv_lines": DRIVER_CSV}


def clean_rides_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the delivered ride files, export them as CSV and read the export back."""
    store = open_output_store(spark, output_dir)
    cleaning.export_rides(store, _read_delivery(spark, data_dir, "ride_csv_lines"))
    return store.commit().read(cleaning.CLEAN_RIDES)


def clean_drivers_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the delivered driver files, export them as CSV and read the export back."""
    store = open_output_store(spark, output_dir)
    cleaning.export_drivers(store, _read_delivery(spark, data_dir, "driver_csv_lines"))
    return store.commit().read(cleaning.CLEAN_DRIVERS)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered file's header fields to identify extra, reordered or missing columns."""
    return _union_delivery_reports(spark, data_dir, Delivery.header_audit)


def csv_parse_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file and line number of each type mismatch and incorrect field count."""
    return _union_delivery_reports(spark, data_dir, Delivery.problems)


def refused_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected CSV files with their rejection reasons and dropped line counts."""
    return _union_delivery_reports(spark, data_dir, Delivery.refused_files)


def stage_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw rides, load them into staging via a CSV export and return the staged rows."""
    store = open_output_store(spark, output_dir)
    _stage_raw_rides(store, data_dir)
    return store.commit().read(staging.RIDES.name)


def stage_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw drivers, load them into staging via a CSV export and return the staged rows."""
    store = open_output_store(spark, output_dir)
    _stage_raw_drivers(store, data_dir)
    return store.commit().read(staging.DRIVERS.name)


def staging_refusals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw rides and drivers concurrently, and count rejected rows by reason."""
    store = open_output_store(spark, output_dir)
    run_concurrently(
        spark,
        lambda: _stage_raw_rides(store, data_dir),
        lambda: _stage_raw_drivers(store, data_dir),
    )
    return staging.count_rejections(store.commit())


def csv_hand_over(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ride_path: str | None = None,
    driver_path: str | None = None,
) -> DataFrame:
    """Export the raw tables to the given CSV paths, stage the files and return the load report."""
    store = open_output_store(spark, output_dir)
    ride_path = ride_path or f"{store.root}/rides_df.csv"
    driver_path = driver_path or f"{store.root}/drivers_df.csv"
    rides, drivers = read_raw_inputs(spark, data_dir)
    run_concurrently(
        spark,
        lambda: export_to_path(cleaning.prepare_rides_for_export(rides), ride_path),
        lambda: export_to_path(cleaning.clean_drivers(drivers), driver_path),
    )
    return staging.stage_files(store, ride_path, driver_path)


def files_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files, publish the view and summarize the load by city and promo code."""
    delivery_paths = [get_table_path(data_dir, name) for name in _DECLARED]
    view = end_to_end.load_files(
        spark, *delivery_paths, open_output_store(spark, output_dir).root
    )
    return end_to_end.summarize_load(view)


def _read_delivery(spark: SparkSession, data_dir: str, name: str) -> Delivery:
    return Delivery(read_table(spark, data_dir, name), _DECLARED[name])


def _union_delivery_reports(
    spark: SparkSession, data_dir: str, report: Callable[[Delivery], DataFrame]
) -> DataFrame:
    reports = {
        name: report(_read_delivery(spark, data_dir, name)) for name in _DECLARED
    }
    return union_with_label("table_name", reports)


def _stage_raw_rides(store: TableStore, data_dir: str) -> None:
    rides = cleaning.normalize_text(read_table(store.spark, data_dir, "rides_raw"))
    export_clean_csv(cleaning.clean_rides(rides), store, cleaning.CLEAN_RIDES)
    staging.load_staging(store, store.locations(cleaning.CLEAN_RIDES), staging.RIDES)


def _stage_raw_drivers(store: TableStore, data_dir: str) -> None:
    drivers = cleaning.normalize_text(read_table(store.spark, data_dir, "drivers_raw"))
    export_clean_csv(cleaning.clean_drivers(drivers), store, cleaning.CLEAN_DRIVERS)
    staging.load_staging(
        store, store.locations(cleaning.CLEAN_DRIVERS), staging.DRIVERS
    )
