"""Run the full exploratory analysis as one job, writing one table per summary or chart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from kerbside.operators import profiling
from kerbside.operators.columns import union_with_label, unpivot_columns
from kerbside.plans import charts, quality, summaries
from kerbside.plans.enrichment import replicate_rides_by_weight, build_weighted_rides
from kerbside.rules import PROMO_RULES, PromoRules
from kerbside.session import run_concurrently
from kerbside.sources.scratch import checkpoint
from kerbside.sources.store import TableStore

# Maps each headline table to its label column and metric columns.
_HEADLINES = {
    "city_summary": ("ride_city", ["n_rides", *summaries.CITY_MEANS]),
    "promo_summary": (
        "promo_code",
        ["n_rides", *summaries.PROMO_MEANS, "total_discount"],
    ),
    "top_drivers_by_fare": ("driver_id", ["n_rides", *summaries.DRIVER_MEANS]),
}

# Reports on the raw inputs. Each function takes (rides, drivers).
_INPUT_REPORTS = {
    "profile_numeric": partial(quality.for_both_inputs, profiling.profile_numeric),
    "profile_text": partial(quality.for_both_inputs, profiling.profile_text),
    "table_overview": partial(quality.for_both_inputs, profiling.table_overview),
    "null_counts": quality.missing_values,
    "key_check_report": quality.key_check_report,
}


def write_report(
    store: TableStore,
    raw_rides: DataFrame,
    raw_drivers: DataFrame,
    rules: PromoRules = PROMO_RULES,
    skip_nulls: bool = False,
) -> None:
    """Compute all report tables and replace the previous report in a single commit.

    City, promo code and rating summaries and histogram bounds share one aggregation. Rankings and
    driver charts are built from the stored summaries. Rides are not cached: each remaining section
    scans only the few columns it needs.
    """
    rides = build_weighted_rides(raw_rides, raw_drivers, rules)

    def write_input_report(name: str) -> None:
        store.replace(name, _INPUT_REPORTS[name](raw_rides, raw_drivers))

    def write_city_reports(preaggregated: DataFrame) -> None:
        summary = store.replace(
            "city_summary", summaries.city_summary(preaggregated, skip_nulls)
        )
        store.replace(
            "rides_by_city", summary.select("ride_city", "n_rides", "position")
        )
        store.replace("city_rankings", summaries.city_rankings(summary))

    def write_promo_reports(preaggregated: DataFrame) -> None:
        summary = store.replace(
            "promo_summary", summaries.promo_summary(preaggregated, skip_nulls)
        )
        store.replace("promo_rankings", summaries.promo_rankings(summary))

    def write_distributions(preaggregated: DataFrame) -> None:
        bounds = preaggregated.selectExpr("inline(extremes)")
        store.replace("ride_histograms", charts.ride_histograms(rides, extremes=bounds))
        store.replace("rating_counts", charts.rating_counts(preaggregated))

    def write_ride_summaries() -> None:
        preaggregated = checkpoint(summaries.preaggregate_rides(rides))
        tasks = [
            partial(writer, preaggregated)
            for writer in (write_city_reports, write_promo_reports, write_distributions)
        ]
        run_concurrently(store.spark, *tasks)

    def write_driver_reports() -> None:
        summary = summaries.driver_summary(raw_rides, raw_drivers, skip_nulls)
        summary = store.replace("driver_summary", summary)
        store.replace("top_drivers_by_fare", summaries.top_drivers_by_fare(summary))
        store.replace(
            "rides_per_driver_histogram", charts.rides_per_driver_histogram(summary)
        )
        trend_lines = store.replace(
            "rating_experience_fit", charts.rating_experience_fit(summary)
        )
        store.replace(
            "rating_experience_points",
            charts.rating_experience_points(summary, trend_lines),
        )

    def write_fare_trends() -> None:
        trend_lines = store.replace("fare_trend_lines", charts.fare_trend_lines(rides))
        points = charts.fare_trend_points(
            replicate_rides_by_weight(raw_rides, raw_drivers), trend_lines
        )
        store.replace("fare_trend_points", points)

    input_report_tasks = [partial(write_input_report, name) for name in _INPUT_REPORTS]
    run_concurrently(
        store.spark,
        write_ride_summaries,
        write_driver_reports,
        write_fare_trends,
        *input_report_tasks,
    )
    store.commit()


def read_report_headlines(store: TableStore) -> DataFrame:
    """Read the city, promo and top-driver tables in long format, one row per metric value."""
    unpivoted = {}
    for name, (label, metrics) in _HEADLINES.items():
        df = store.read(name).selectExpr(
            "position", f"string({label}) AS label", *metrics
        )
        unpivoted[name] = unpivot_columns(
            df, names_to="metric", keep=["position", "label"]
        )
    return union_with_label("report", unpivoted)
