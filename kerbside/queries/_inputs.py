"""Shared entry point helpers for reading input tables and opening output stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.warehouse import complete_star
from kerbside.sources.scratch import create_scratch_folder
from kerbside.sources.store import Partitioning, TableStore
from kerbside.sources.tables import read_table


def read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw rides and drivers tables."""
    return read_table(spark, data_dir, "rides_raw"), read_table(
        spark, data_dir, "drivers_raw"
    )


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged rides and drivers tables."""
    rides = read_table(spark, data_dir, "rides_staged")
    return rides, read_table(spark, data_dir, "drivers_staged")


def open_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open the table store in `output_dir`, or in a new scratch directory if none is given."""
    return TableStore(spark, output_dir or create_scratch_folder(spark))


def get_or_build_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    partitioning: Partitioning | None = None,
) -> TableStore:
    """Return the star schema store in `output_dir`, building any missing tables from staging."""
    store = open_output_store(spark, output_dir)
    return complete_star(store, *staged(spark, data_dir), partitioning=partitioning)
