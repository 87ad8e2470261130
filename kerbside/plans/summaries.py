"""Exploratory summaries and rankings by city, promo code and driver.

`rides` is the output of `enrich_rides` or the cheaper `build_weighted_rides`. By default, a null
value propagates to its group's mean or sum; set `skip_nulls` to ignore nulls instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    isnull,
    struct,
)

from kerbside.functions.aggregates import weighted_mean, weighted_sum
from kerbside.functions.columns import ColumnOrName, alias_expressions
from kerbside.functions.dates import weekday_label
from kerbside.functions.numbers import finite
from kerbside.operators.columns import rename_columns, summarise, unpivot_columns
from kerbside.operators.joins import join_all_matches, ensure_size_estimate
from kerbside.operators.ranking import (
    round_for_ranking,
    sort_desc,
    top_k,
    with_position,
)
from kerbside.plans.cleaning import clean_drivers, clean_rides
from kerbside.plans.enrichment import DRIVER_KEY, WEIGHT_COLUMN, get_weight_column
from kerbside.rules import NO_PROMO

# For each summary, the output column names mapped to the ride columns they average.
CITY_MEANS = {
    "avg_distance": "distance_km",
    "avg_duration": "duration_min",
    "avg_fare": "fare",
    "avg_rating": "rating",
    "avg_speed": "speed_kmh",
    "avg_rev_per_min": "revenue_per_min",
    "long_ride_share": "long_ride",
}
PROMO_MEANS = {
    "avg_distance": "distance_km",
    "avg_fare": "fare",
    "avg_rating": "rating",
}
WEEKDAY_MEANS = {**PROMO_MEANS, "avg_speed": "speed_kmh"}
DRIVER_MEANS = {
    "avg_fare": "fare",
    "avg_rating_rides": "rating",
    "avg_distance": "distance_km",
}

CITY_RANK_METRICS = (
    "avg_fare",
    "avg_rating",
    "avg_speed",
    "avg_rev_per_min",
    "long_ride_share",
)
PROMO_RANK_METRICS = ("n_rides", "avg_fare", "avg_rating", "total_discount")

DRIVER_COLUMNS = (
    "driver_id",
    "name",
    "age",
    "driver_city",
    "experience_years",
    "average_rating",
    "active_status",
)


def count_rides(rides: DataFrame, by: str, **measures: Column) -> DataFrame:
    """Group rides by the `by` column and compute `n_rides` and any additional measures."""
    return summarise(
        rides, [by], n_rides=f"sum({get_weight_column(rides) or 1})", **measures
    )


def preaggregate_rides(rides: DataFrame) -> DataFrame:
    """Aggregate rides to one weighted row per city, promo code, rating and set of null measures.

    Each measure holds its group's mean. This preserves the city and promo summaries and the rating
    counts, with or without `skip_nulls`, so all of them can be computed from a single scan.
    `extremes` holds two structs: the minimum and maximum finite value of each measure.
    """
    keys = ["ride_city", "promo_code", "rating"]
    mean_columns = [*CITY_MEANS.values(), *PROMO_MEANS.values(), "discount_amount"]
    measures = {name: name for name in mean_columns if name not in keys}
    null_mask = sum(
        isnull(name).cast("int") * 2**bit for bit, name in enumerate(measures)
    )
    bounds = [
        struct(*(agg(finite(m)).alias(m) for m in measures)) for agg in (F.min, F.max)
    ]
    return summarise(
        rides.withColumns(
            {"long_ride": expr("double(long_ride)"), "lacking": null_mask}
        ),
        [*keys, "lacking"],
        **{WEIGHT_COLUMN: f"sum({get_weight_column(rides) or 1})"},
        **_build_mean_exprs(rides, measures, skip_nulls=True),
        extremes=array(*bounds),
    ).drop("lacking")


def rides_by_city(rides: DataFrame) -> DataFrame:
    """Count rides per city, sorted by descending count."""
    return sort_desc(count_rides(rides, "ride_city"), "n_rides", ["ride_city"])


def city_measures(rides: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute the ride count and mean measures for each city.

    Speed and revenue per minute are means of per-ride ratios, not ratios of city totals.
    """
    rides = rides.withColumn("long_ride", expr("double(long_ride)"))
    return count_rides(
        rides, "ride_city", **_build_mean_exprs(rides, CITY_MEANS, skip_nulls)
    )


def city_summary(rides: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Return `city_measures` sorted by descending ride count."""
    return sort_desc(city_measures(rides, skip_nulls), "n_rides", ["ride_city"])


def promo_measures(rides: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute the ride count, mean measures and total discount for each promo code."""
    return count_rides(
        rides,
        "promo_code",
        **_build_mean_exprs(rides, PROMO_MEANS, skip_nulls),
        total_discount=weighted_sum(
            "discount_amount", get_weight_column(rides), skip_nulls
        ),
    )


def promo_summary(rides: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Return `promo_measures` sorted by descending ride count."""
    return sort_desc(
        promo_measures(rides, skip_nulls), "n_rides", _get_promo_sort_order()
    )


def summarize_by_weekday(rides: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute the ride count and mean measures for each weekday.

    `position` runs from 1 (Sunday) to 7 (Saturday), with 8 for null dates.
    """
    weekday_columns = {
        "weekday": weekday_label("date"),
        "position": expr("coalesce(dayofweek(date), 8)"),
    }
    means = _build_mean_exprs(rides, WEEKDAY_MEANS, skip_nulls)
    return count_rides(
        rides.withColumns(weekday_columns),
        "weekday",
        **means,
        position=F.max("position"),
    )


def driver_summary(
    raw_rides: DataFrame, raw_drivers: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Return each driver's attributes, ride count and mean fare, rating and distance.

    Drivers without rides are excluded, and unmatched ids have null attributes. As in the analysis
    table, conflicting records for an id each get a row, and an exact duplicate doubles the count.

    Rides are aggregated to one row per driver id before the join.
    """
    rides = clean_rides(raw_rides)
    ride_stats = count_rides(
        rides, "driver_id", **_build_mean_exprs(rides, DRIVER_MEANS, skip_nulls)
    )
    drivers = rename_columns(clean_drivers(raw_drivers), {"city": "driver_city"})
    distinct_drivers = summarise(drivers, DRIVER_COLUMNS, n_copies="count(*)")
    return join_all_matches(
        ride_stats, ensure_size_estimate(distinct_drivers), DRIVER_KEY, unique_rows=True
    ).select(
        *DRIVER_COLUMNS,
        *alias_expressions(n_rides="n_rides * coalesce(n_copies, 1)"),
        *DRIVER_MEANS,
    )


def top_drivers_by_fare(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows of `driver_summary` by mean fare, with no minimum ride count."""
    sort_order = [
        desc_nulls_last(round_for_ranking("avg_fare")),
        *map(asc_nulls_last, DRIVER_COLUMNS),
    ]
    return top_k(summary, k, sort_order).select(
        *alias_expressions(position="bigint(position)"), *summary.columns
    )


def city_rankings(summary: DataFrame) -> DataFrame:
    """Rank the cities from `city_measures` in ascending order of each charted metric."""
    return _rank_by_each_metric(summary, "ride_city", CITY_RANK_METRICS, ["ride_city"])


def promo_rankings(summary: DataFrame) -> DataFrame:
    """Rank the promo codes from `promo_measures` in ascending order of each charted metric."""
    return _rank_by_each_metric(
        summary, "promo_code", PROMO_RANK_METRICS, _get_promo_sort_order()
    )


def _build_mean_exprs(
    rides: DataFrame, means: Mapping[str, str], skip_nulls: bool
) -> dict[str, Column]:
    weight = get_weight_column(rides)
    return {
        name: weighted_mean(column, weight, skip_nulls)
        for name, column in means.items()
    }


def _get_promo_sort_order() -> list[ColumnOrName]:
    """Return sort keys that order promo codes alphabetically, with `NO_PROMO` last."""
    return [col("promo_code") == NO_PROMO, "promo_code"]


def _rank_by_each_metric(
    summary: DataFrame,
    key: str,
    metrics: Sequence[str],
    tiebreakers: Sequence[ColumnOrName],
) -> DataFrame:
    unpivoted_df = unpivot_columns(
        summary.select(key, *metrics), names_to="metric", keep=[key]
    )
    sort_order = [
        asc_nulls_last(column) for column in (round_for_ranking("value"), *tiebreakers)
    ]
    return with_position(
        unpivoted_df.select("metric", key, "value"), sort_order, by=["metric"]
    )
