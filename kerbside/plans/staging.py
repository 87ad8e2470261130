"""Load cleaned CSV files into the warehouse's typed staging tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from kerbside.functions.aggregates import decimal_sum
from kerbside.functions.text import concat_reasons
from kerbside.operators.columns import (
    drop_null_keys,
    union_by_name,
    union_with_label,
    summarise,
)
from kerbside.operators.constraints import find_duplicate_keys
from kerbside.operators.joins import join_sparse_lookup
from kerbside.schemas import STAGED_DRIVERS, STAGED_RIDES, Schema
from kerbside.session import run_concurrently
from kerbside.sources.exports import read_export
from kerbside.sources.scratch import materialize, scratch_scope
from kerbside.sources.store import TableStore


class StagingTable(NamedTuple):
    """A staging table's name, quarantine table, schema and constraints."""

    name: str
    quarantine: str
    schema: Schema
    key: str
    required: tuple[str, ...] = ()


RIDES = StagingTable(
    "rides_staged", "rides_refused", STAGED_RIDES, "ride_id", ("driver_id",)
)
DRIVERS = StagingTable("drivers_staged", "drivers_refused", STAGED_DRIVERS, "driver_id")


def load_staging(
    store: TableStore,
    path: str | list[str],
    table: StagingTable,
    multiline: bool = True,
) -> DataFrame:
    """Load the cleaned CSV at `path`, quarantine invalid rows and return the staging table.

    A row is rejected if its key or a required column is null, a value doesn't fit its type, or its
    key is duplicated. All rows with a duplicate key are rejected, since there is no way to tell
    which is correct. `reasons` lists every rule that a rejected row violates. `multiline` controls
    how `read_export` handles embedded line breaks.
    """
    reasons = concat_reasons(
        **{f"null_{name}": isnull(name) for name in (table.key, *table.required)},
        unfit_value=isnotnull("unfit_cells"),
        repeated_key=isnotnull("n_rows"),
    )
    with scratch_scope(store.spark):
        # CSV parsing dominates the cost, so materialize once for the key check and both outputs.
        parsed_df = materialize(read_export(store.spark, path, table.schema, multiline))
        duplicate_keys = materialize(
            find_duplicate_keys(drop_null_keys(parsed_df, [table.key]), [table.key])
        )
        flagged_df = join_sparse_lookup(parsed_df, duplicate_keys, [table.key])
        checked_df = flagged_df.withColumn("reasons", reasons).drop("n_rows")
        staged_df, _ = run_concurrently(
            store.spark,
            lambda: store.replace(
                table.name, checked_df.filter("reasons = ''").select(*table.schema)
            ),
            lambda: store.replace(table.quarantine, checked_df.filter("reasons != ''")),
        )
    return staged_df


def stage_files(
    store: TableStore, ride_path: str, driver_path: str, multiline: bool = True
) -> DataFrame:
    """Stage cleaned ride and driver CSVs from any source in one commit; return the load report."""
    run_concurrently(
        store.spark,
        lambda: load_staging(store, ride_path, RIDES, multiline),
        lambda: load_staging(store, driver_path, DRIVERS, multiline),
    )
    return build_load_report(store.commit())


def build_load_report(store: TableStore) -> DataFrame:
    """Count stored records by input table, city and `outcome`.

    A rejected record's outcome is the first of `bad_value`, `missing_id` and `repeated_id` that
    applies. All others are `staged`. Staged rides also report their latest date and total fare.
    """
    outcome_sql = """CASE WHEN unfit_cells IS NOT NULL THEN 'bad_value'
                    WHEN startswith(reasons, 'null_') THEN 'missing_id' ELSE 'repeated_id' END"""

    def read_outcomes(table: StagingTable, *measures: str) -> DataFrame:
        staged_df = store.read(table.name).selectExpr(
            "city", "'staged' AS outcome", *measures
        )
        rejected_df = store.read(table.quarantine).selectExpr(
            "city", f"{outcome_sql} AS outcome"
        )
        return union_by_name([staged_df, rejected_df])

    outcomes = {
        "rides_raw": read_outcomes(RIDES, "date", "fare"),
        "drivers_raw": read_outcomes(DRIVERS),
    }
    return summarise(
        union_with_label("table_name", outcomes),
        ["table_name", "city", "outcome"],
        n_rows="count(*)",
        last_date="max(date)",
        total_fare=decimal_sum("fare"),
    )


def count_rejections(store: TableStore) -> DataFrame:
    """Count rejected rows by staging table and combination of rejection reasons."""
    counts = {
        table.name: summarise(
            store.read(table.quarantine), ["reasons"], n_rows="count(*)"
        )
        for table in (RIDES, DRIVERS)
    }
    return union_with_label("table_name", counts)
