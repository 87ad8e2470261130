"""Dashboards and management reports on the rides accepted into the star schema.

The dashboards query the analytics view over the star schema in `output_dir`, building the schema
first if needed. The reports read staging directly and do not require a persisted star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import dashboards, driver_reports, revenue_reports, star
from kerbside.plans.view import publish_view
from kerbside.queries._inputs import open_output_store, staged, get_or_build_star

DASHBOARD_EXTRACT = "dashboard_extract"

# Example ad hoc query: promotion cost on weekdays versus weekends.
PROMOTION_COST_BY_QUARTER = """
    SELECT region, year, quarter, is_weekend,
        count(*) AS n_rides,
        count(DISTINCT driver_id) AS n_drivers,
        CAST(sum(discount_amount) AS decimal(38,2)) AS total_discount,
        avg(CAST(ride_rating AS double)) AS avg_rating
    FROM v_rides_analytics
    WHERE promo_type <> 'NONE'
    GROUP BY region, year, quarter, is_weekend
"""


def revenue_by_region_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rides, fares and discounts by region and month for the revenue dashboard."""
    return dashboards.revenue_by_region_month(_load_view(spark, data_dir, output_dir))


def promotions_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rides, fares and discounts by promotion type for the promotions dashboard."""
    return dashboards.summarize_promotions_by_type(
        _load_view(spark, data_dir, output_dir)
    )


def ride_characteristics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ride metrics by the weekend and long-ride flags for the ride dashboard."""
    return dashboards.summarize_ride_characteristics(
        _load_view(spark, data_dir, output_dir)
    )


def driver_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rides, active days, revenue and ratings per driver for the driver dashboard."""
    store = get_or_build_star(spark, data_dir, output_dir)
    return dashboards.driver_performance(
        publish_view(store), store.read(star.DIM_DRIVERS)
    )


def adhoc_view_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = PROMOTION_COST_BY_QUARTER,
) -> DataFrame:
    """Run SQL against `v_rides_analytics`, defaulting to promotion cost by region and quarter."""
    return dashboards.query_view(get_or_build_star(spark, data_dir, output_dir), sql)


def revenue_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct driver counts at city, state, region and country level."""
    return driver_reports.rollup_revenue_by_geography(
        *_read_rides_and_drivers(spark, data_dir)
    )


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a cube of totals over the dashboard's four filter dimensions."""
    store = open_output_store(spark, output_dir)
    extract = driver_reports.dashboard_extract(
        *_read_rides_and_drivers(spark, data_dir)
    )
    store.replace(DASHBOARD_EXTRACT, extract)
    return store.commit().read(DASHBOARD_EXTRACT)


def top_drivers_per_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by revenue for each city and month."""
    return driver_reports.rank_top_drivers_per_city_month(
        *_read_rides_and_drivers(spark, data_dir)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by revenue and compute their cumulative share of the total."""
    return driver_reports.compute_revenue_concentration(
        *_read_rides_and_drivers(spark, data_dir)
    )


def home_city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides by driver home city and ride city."""
    return driver_reports.compute_home_city_flows(
        *_read_rides_and_drivers(spark, data_dir)
    )


def driver_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drivers by status and experience band, including drivers with no rides."""
    return driver_reports.summarize_driver_segments(
        *_read_rides_and_drivers(spark, data_dir)
    )


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for driver cohorts, defined by first ride month."""
    return driver_reports.compute_driver_retention(
        *_read_rides_and_drivers(spark, data_dir)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with its 7-day mean, month-to-date total and 7-day lag."""
    return revenue_reports.compute_daily_revenue_trend(
        star.filter_accepted_rides(*staged(spark, data_dir))
    )


def weekly_demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per city and week, pivoted by weekday."""
    return revenue_reports.build_weekly_demand_matrix(
        star.filter_accepted_rides(*staged(spark, data_dir))
    )


def promo_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promo code's rides with the no-promo baseline in the same city."""
    return revenue_reports.compare_promos_to_baseline(
        star.filter_accepted_rides(*staged(spark, data_dir))
    )


def _load_view(spark: SparkSession, data_dir: str, output_dir: str | None) -> DataFrame:
    return publish_view(get_or_build_star(spark, data_dir, output_dir))


def _read_rides_and_drivers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    rides, drivers = staged(spark, data_dir)
    return star.filter_complete_rides(rides), star.filter_named_drivers(drivers)
