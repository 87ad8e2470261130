"""Read-only data quality reports on the raw inputs and incoming rides."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnull, when

from kerbside.functions.columns import alias_expressions
from kerbside.functions.dates import matches_date_format, parse_month_day_year
from kerbside.operators import constraints, profiling
from kerbside.operators.columns import rename_columns, union_with_label, summarise
from kerbside.operators.profiling import Range
from kerbside.operators.sampling import find_heavy_hitters
from kerbside.plans.cleaning import recode_rides
from kerbside.plans.enrichment import DRIVER_KEY
from kerbside.session import run_concurrently

# Valid range for each measure, based on real-world limits.
RIDE_RANGES: Mapping[str, Range] = {
    "distance_km": Range(lower=0),
    "duration_min": Range(lower=0),
    "fare": Range(lower=0),
    "rating": Range(1, 5),
}
DRIVER_RANGES: Mapping[str, Range] = {
    "age": Range(16, 100),
    "experience_years": Range(0, "age"),
    "average_rating": Range(1, 5),
}


def for_both_inputs(
    report: Callable[[DataFrame], DataFrame], rides: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Run `report` on raw rides and drivers and union the results, labelled by `table_name`."""
    reports = run_concurrently(
        rides.sparkSession, lambda: report(rides), lambda: report(drivers)
    )
    return _union_labelled_inputs(*reports)


def _union_labelled_inputs(
    ride_report: DataFrame, driver_report: DataFrame
) -> DataFrame:
    return union_with_label(
        "table_name", {"rides_raw": ride_report, "drivers_raw": driver_report}
    )


def missing_values(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Count missing values per column before (`n_na`) and after cleaning (`n_na_cleaned`).

    Both are needed: cleaning fills in promo codes but sets unparseable dates to null.
    """
    recoded_counts = profiling.null_counts(
        recode_rides(rides.select("date", "promo_code"))
    )
    cleaned_counts = recoded_counts.selectExpr("variable", "n_na AS n_na_cleaned")
    ride_report = profiling.null_counts(rides).join(
        broadcast(cleaned_counts), "variable", "left"
    )
    return _union_labelled_inputs(
        ride_report, profiling.null_counts(drivers)
    ).selectExpr(
        "table_name",
        "variable",
        "n_na",
        "coalesce(n_na_cleaned, n_na) AS n_na_cleaned",
        "position",
    )


def find_unparsed_dates(rides: DataFrame) -> DataFrame:
    """Return each unparseable date string with its failure reason and ride count."""
    date_counts = summarise(
        rides.filter("date IS NOT NULL"), ["date"], n_rides="count(*)"
    )
    reason = when(matches_date_format("date"), "impossible_date").otherwise(
        "wrong_layout"
    )
    unparsed = date_counts.filter(isnull(parse_month_day_year("date")))
    return unparsed.select(
        *alias_expressions(date_text="date", reason=reason), "n_rides"
    )


def count_out_of_range_values(
    rides: DataFrame,
    drivers: DataFrame,
    ride_ranges: Mapping[str, Range] = RIDE_RANGES,
    driver_ranges: Mapping[str, Range] = DRIVER_RANGES,
) -> DataFrame:
    """Count the values below and above each measure's valid range."""
    return _union_labelled_inputs(
        profiling.range_violations(rides, ride_ranges),
        profiling.range_violations(drivers, driver_ranges),
    )


def find_key_violations(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Find duplicate or null ride and driver ids. A version count of 1 means identical rows."""

    def find_violations(df: DataFrame) -> DataFrame:
        key = "ride_id" if df is rides else "driver_id"
        return rename_columns(
            constraints.primary_key_violations(df, [key]), {key: "key_value"}
        )

    return for_both_inputs(find_violations, rides, drivers)


def find_unknown_driver_ids(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return driver ids referenced by rides but missing from `drivers`, with their `n_rides`."""
    coverage = constraints.key_coverage(rides, drivers, DRIVER_KEY)
    return coverage.filter("n_parent = 0").selectExpr("driver_id", "n_child AS n_rides")


def find_idle_driver_ids(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the ids of drivers with no rides."""
    coverage = constraints.key_coverage(rides, drivers, DRIVER_KEY)
    return coverage.filter("n_child = 0").select("driver_id")


def find_high_volume_driver_ids(
    rides: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return driver ids with an implausibly high share of rides, such as shared accounts."""
    heavy_hitters = find_heavy_hitters(rides, "driver_id", min_share)
    return rename_columns(
        heavy_hitters, {"n_rows": "approx_rides", "total_rows": "total_rides"}
    )


def key_check_report(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return a one-row summary of key uniqueness, referential integrity and join cardinality.

    `n_joined` is the analysis table's row count, and `n_unmatched` counts its rows with no driver
    name. Both are derived from counts per driver id, without running the join.
    """
    counts_per_id = summarise(
        rides.selectExpr(
            "driver_id", "true AS is_ride", "false AS nameless"
        ).unionByName(
            drivers.selectExpr(
                "driver_id", "false AS is_ride", "name IS NULL AS nameless"
            )
        ),
        DRIVER_KEY,
        rides="count_if(is_ride)",
        records="count_if(NOT is_ride)",
        nameless="count_if(nameless)",
    )
    report = summarise(
        counts_per_id,
        [],
        n_rides="coalesce(sum(rides), 0)",
        n_drivers="coalesce(sum(records), 0)",
        driver_id_repeated="count_if(records > 1) > 0",
        n_unknown_ids="count_if(records = 0)",
        n_idle_ids="count_if(rides = 0)",
        n_joined="coalesce(sum(rides * greatest(records, 1)), 0)",
        n_unmatched="coalesce(sum(rides * if(records = 0, 1, nameless)), 0)",
    )
    duplicate_flag = alias_expressions(
        ride_id_repeated=constraints.has_duplicate_keys(rides, ["ride_id"]).scalar()
    )
    return report.select(*report.columns[:2], *duplicate_flag, *report.columns[2:])


def find_missing_dimension_keys(
    incoming_rides: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return incoming foreign keys missing from their dimension, with row and ride counts.

    `dimensions` maps each foreign key column to its dimension table.
    """
    orphans = {
        key: constraints.foreign_key_violations(
            incoming_rides, dimension, [key]
        ).selectExpr(f"string({key}) AS key_value", "ride_id")
        for key, dimension in dimensions.items()
    }
    return summarise(
        union_with_label("key_column", orphans),
        ["key_column", "key_value"],
        n_rows="count(*)",
        n_rides="count(DISTINCT ride_id)",
    )
