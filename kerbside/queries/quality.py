"""Data profiling and data quality checks for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import constraints, profiling
from kerbside.operators.columns import union_with_label
from kerbside.plans import audits, enrichment, quality, star
from kerbside.queries._inputs import read_raw_inputs, staged
from kerbside.sources.tables import read_table


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each raw table, and the type and first values of each column."""
    return quality.for_both_inputs(
        profiling.table_overview, *read_raw_inputs(spark, data_dir)
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw column, including min, max, quartiles and mean for numeric columns."""
    return quality.for_both_inputs(
        profiling.column_summary, *read_raw_inputs(spark, data_dir)
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw numeric columns: completeness, spread, exact quartiles and a small histogram."""
    return quality.for_both_inputs(
        profiling.profile_numeric, *read_raw_inputs(spark, data_dir)
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each raw numeric column in a single scan."""
    return quality.for_both_inputs(
        profiling.approx_percentiles, *read_raw_inputs(spark, data_dir)
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, whitespace-only and distinct values in each raw string column."""
    return quality.for_both_inputs(
        profiling.profile_text, *read_raw_inputs(spark, data_dir)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column before and after cleaning, ranked highest first."""
    return quality.missing_values(*read_raw_inputs(spark, data_dir))


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings that fail to parse, with the number of rides affected by each."""
    return quality.find_unparsed_dates(read_table(spark, data_dir, "rides_raw"))


def impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values for each raw measure."""
    return quality.count_out_of_range_values(*read_raw_inputs(spark, data_dir))


def key_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize key uniqueness and referential integrity of raw rides and drivers in one row."""
    return quality.key_check_report(*read_raw_inputs(spark, data_dir))


def has_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw table has duplicate keys, as a quick check before staging."""
    rides, drivers = read_raw_inputs(spark, data_dir)
    results_by_table = {
        "rides_raw": constraints.has_duplicate_keys(rides, ["ride_id"]),
        "drivers_raw": constraints.has_duplicate_keys(drivers, ["driver_id"]),
    }
    return union_with_label("table_name", results_by_table)


def unmatched_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides with no driver name in the analysis table."""
    return constraints.count_unmatched_rows(
        *read_raw_inputs(spark, data_dir), enrichment.DRIVER_KEY
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and null raw keys, distinguishing exact duplicates from conflicting rows."""
    return quality.find_key_violations(*read_raw_inputs(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for staged columns that violate the star schema's NOT NULL constraints."""
    rides, drivers = staged(spark, data_dir)
    violations_by_table = {
        "rides_staged": constraints.not_null_violations(rides, star.FACT_KEYS),
        "drivers_staged": constraints.not_null_violations(
            drivers, ["driver_id", "name"]
        ),
    }
    return union_with_label("table_name", violations_by_table)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride feed's driver, city, promo and date keys missing from staged dimensions."""
    rides, drivers = staged(spark, data_dir)
    dimensions = dict.fromkeys(("city", "promo_code", "date"), rides)
    dimensions["driver_id"] = star.filter_named_drivers(drivers)
    return quality.find_missing_dimension_keys(
        read_table(spark, data_dir, "ride_feed"), dimensions
    )


def unknown_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver ids referenced by raw rides but missing from the raw drivers table."""
    return quality.find_unknown_driver_ids(*read_raw_inputs(spark, data_dir))


def idle_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of raw drivers with no rides."""
    return quality.find_idle_driver_ids(*read_raw_inputs(spark, data_dir))


def heavy_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver ids with over 0.5% of all raw rides, which are likely shared accounts."""
    return quality.find_high_volume_driver_ids(read_table(spark, data_dir, "rides_raw"))


def distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw rides and flag conflicting rows that share an id."""
    return constraints.deduplicate_and_flag_conflicts(
        read_table(spark, data_dir, "rides_raw"), ["ride_id"]
    )


def ride_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rides whose distance, duration or fare is an outlier for their city."""
    return audits.find_ride_outliers(read_table(spark, data_dir, "rides_staged"))


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged ride's city to its canonical name and region."""
    aliases = read_table(spark, data_dir, "city_aliases")
    return audits.standardize_cities(
        read_table(spark, data_dir, "rides_staged"), aliases
    )


def restate_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promo code's discounts under the campaign terms and the default rules."""
    terms = read_table(spark, data_dir, "promo_terms")
    return audits.restate_discounts(read_table(spark, data_dir, "rides_staged"), terms)


def reconcile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exploration and warehouse discounts and long-ride flags by promo code."""
    return audits.reconcile_measures(read_table(spark, data_dir, "rides_staged"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per city between the staged rides and the feed's new rides."""
    feed = read_table(spark, data_dir, "ride_feed")
    return audits.compute_delivery_drift(
        read_table(spark, data_dir, "rides_staged"), feed
    )
