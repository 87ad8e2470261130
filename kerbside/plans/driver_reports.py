"""Reports that count or rank drivers.

`drivers` is the driver dimension and `rides` is the fact table. To report directly from staging,
use `star.filter_named_drivers` and `star.filter_complete_rides`: the join drops unmatched rides.

Each report pre-aggregates rides by driver and its own grouping columns. This limits skew: a shared
account with a third of all rides is reduced to a few rows before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, months_between, trunc

from kerbside.functions.aggregates import mean_as_double, decimal_sum
from kerbside.functions.lookups import lookup_promo_type, lookup_region, lookup_state
from kerbside.functions.numbers import floor_to_multiple
from kerbside.operators.columns import (
    rename_columns,
    single_row,
    union_by_name,
    summarise,
)
from kerbside.operators.joins import with_group_totals
from kerbside.operators.quantiles import quantile, rank_value_counts
from kerbside.operators.ranking import top_k, with_running_totals
from kerbside.operators.subtotals import subtotals
from kerbside.plans.view import DRIVER_ALIASES
from kerbside.rules import GEOGRAPHY, PROMO_RULES, Geography, PromoRules


def rollup_revenue_by_geography(
    rides: DataFrame, drivers: DataFrame, geography: Geography = GEOGRAPHY
) -> DataFrame:
    """Roll up rides, distinct drivers and fares to each `level`: total, region, state and city."""
    geo_columns = {
        "region": lookup_region("city", geography),
        "state": lookup_state("city", geography),
    }
    hierarchy = ["region", "state", "city"]
    driver_totals = _aggregate_by_driver(rides, drivers, ["city"]).withColumns(
        geo_columns
    )
    rollup = subtotals(
        driver_totals, "driver_id", [hierarchy], ["n_rides", "total_fare"]
    )
    # Empty input produces no subtotals, so add a placeholder to guarantee a grand total row.
    total_placeholder = single_row(rides.sparkSession).selectExpr("7 AS rolled_up")
    level = expr("elt(bit_count(rolled_up) + 1, 'city', 'state', 'region', 'total')")
    return summarise(
        union_by_name([rollup, total_placeholder]).withColumn("level", level),
        ["level", *hierarchy],
        n_rides="coalesce(sum(n_rides), 0)",
        n_drivers="coalesce(sum(n_distinct), 0)",
        total_fare="sum(total_fare)",
    )


def dashboard_extract(
    rides: DataFrame, drivers: DataFrame, rules: PromoRules = PROMO_RULES
) -> DataFrame:
    """Compute totals for all 16 grouping sets of city, month, promo type and driver status.

    `rolled_up` is a bitmask of the rolled-up columns (8, 4, 2 and 1 respectively), which
    distinguishes subtotals from null values. Distinct driver counts are exact.
    """
    dimensions = ["ride_city", "month_start", "promo_type"]
    driver_totals = _aggregate_by_driver(
        _with_city_month(rides).withColumn(
            "promo_type", lookup_promo_type("promo_code", rules)
        ),
        drivers,
        dimensions,
        rating_sum="sum(double(rating))",
        n_rated="count(rating)",
    )
    # Every subset of the three dimensions is a prefix of one of their rotations.
    rotations = [dimensions[i:] + dimensions[:i] for i in range(len(dimensions))]
    measures = ["n_rides", "total_fare", "rating_sum", "n_rated"]
    return subtotals(
        driver_totals, "driver_id", rotations, measures, traits=["active_status"]
    ).selectExpr(
        "rolled_up",
        *dimensions,
        "active_status",
        "n_rides",
        "n_distinct AS n_drivers",
        "total_fare",
        "try_divide(rating_sum, n_rated) AS avg_rating",
    )


def rank_top_drivers_per_city_month(
    rides: DataFrame, drivers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` drivers by revenue per city and month, breaking ties by lowest id."""
    group_columns = ["ride_city", "month_start"]
    driver_totals = _fill_null_fares(
        _aggregate_by_driver(_with_city_month(rides), drivers, group_columns)
    )
    top_drivers = top_k(
        driver_totals, k, [desc("total_fare"), asc("driver_id")], group_columns
    )
    return top_drivers.select(
        *group_columns, "position", "driver_id", "driver_name", "n_rides", "total_fare"
    )


def compute_revenue_concentration(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rank drivers by revenue, with the running total and cumulative revenue share."""
    driver_totals = _fill_null_fares(_aggregate_by_driver(rides, drivers, []))
    ranked = with_running_totals(
        driver_totals.selectExpr("driver_id", "total_fare", "1 AS drivers"),
        ["drivers", "total_fare"],
        [desc("total_fare"), asc("driver_id")],
    )
    return ranked.selectExpr(
        "driver_id",
        "running_drivers AS position",
        "total_fare",
        "running_total_fare AS running_fare",
        "try_divide(double(running_total_fare), double(overall_total_fare)) AS running_share",
    )


def compute_home_city_flows(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Aggregate by home city and ride city, with each pair's share of the home city's rides."""
    flows = summarise(
        _aggregate_by_driver(_with_city_month(rides), drivers, ["ride_city"]),
        ["ride_city", "driver_city"],
        n_rides="sum(n_rides)",
        n_drivers="count(*)",
        total_fare="sum(total_fare)",
    )
    return with_group_totals(
        flows, ["driver_city"], home_rides="sum(n_rides)"
    ).selectExpr(
        "ride_city",
        "driver_city",
        "coalesce(ride_city = driver_city, false) AS at_home",
        "n_rides",
        "n_drivers",
        "total_fare",
        "n_rides / home_rides AS ride_share",
    )


def summarize_driver_segments(
    rides: DataFrame, drivers: DataFrame, band_years: int = 5
) -> DataFrame:
    """Summarize drivers by status and experience band, equally weighted and including idle ones."""
    segment_columns = ["active_status", "experience_from"]
    ride_stats = summarise(
        rides, ["driver_id"], n_rides="count(*)", ride_rating=mean_as_double("rating")
    )
    all_drivers = drivers.join(ride_stats, "driver_id", "left").withColumns(
        {
            "experience_from": floor_to_multiple("experience_years", band_years),
            "value": expr("coalesce(n_rides, 0)"),
        }
    )
    by_ride_count = summarise(
        all_drivers,
        [*segment_columns, "value"],
        n="count(*)",
        listed_sum="sum(double(average_rating))",
        n_listed="count(average_rating)",
        earned_sum="sum(ride_rating)",
        n_earned="count(ride_rating)",
    )
    return summarise(
        rank_value_counts(by_ride_count, segment_columns),
        segment_columns,
        n_drivers="sum(n)",
        n_idle="sum(if(value = 0, n, 0))",
        n_rides="sum(n * value)",
        median_rides=quantile(0.5).cast("double"),
        avg_listed_rating="try_divide(sum(listed_sum), sum(n_listed))",
        avg_ride_rating="try_divide(sum(earned_sum), sum(n_earned))",
    )


def compute_driver_retention(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute monthly retention and fares for driver cohorts, defined by month of first ride.

    Each window partition has only one row per month for a driver or cohort.
    """
    driver_months = _aggregate_by_driver(
        rides.withColumn("month", trunc("date", "month")), drivers, ["month"]
    )
    with_cohort = driver_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("driver_id"))
    )
    cohort_totals = summarise(
        with_cohort.withColumn(
            "months_since", months_between("month", "cohort_month").cast("int")
        ),
        ["cohort_month", "months_since"],
        n_working="count(*)",
        n_rides="sum(n_rides)",
        total_fare="sum(total_fare)",
    )
    cohort_size = F.max("n_working").over(Window.partitionBy("cohort_month"))
    return cohort_totals.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_working",
        "n_working / cohort_size AS retention",
        "n_rides",
        "total_fare",
    )


def _aggregate_by_driver(
    rides: DataFrame, drivers: DataFrame, by: Sequence[str], **extra_aggs: Column | str
) -> DataFrame:
    """Aggregate rides by driver and `by`, then join driver attributes using the view's aliases."""
    driver_totals = summarise(
        rides,
        ["driver_id", *by],
        n_rides="count(*)",
        total_fare=decimal_sum("fare"),
        **extra_aggs,
    )
    return driver_totals.join(rename_columns(drivers, DRIVER_ALIASES), "driver_id")


def _with_city_month(rides: DataFrame) -> DataFrame:
    renamed = rename_columns(rides, {"city": "ride_city"})
    return renamed.withColumn("month_start", trunc("date", "month"))


def _fill_null_fares(driver_totals: DataFrame) -> DataFrame:
    return driver_totals.withColumn("total_fare", expr("coalesce(total_fare, 0)"))
