"""Dashboard queries on the analytics view. Sums and means ignore nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.functions.aggregates import mean_as_double, decimal_sum
from kerbside.operators.columns import rename_columns, summarise
from kerbside.plans.view import DRIVER_ALIASES, publish_view
from kerbside.sources.store import TableStore


def aggregate_view_metrics(
    view: DataFrame,
    by: Sequence[str],
    where: Column | str | None = None,
    **extra_aggs: Column | str,
) -> DataFrame:
    """Aggregate ride count, total fare and discount, and mean rating, distance and speed per group.

    `by` can list any view columns. Aggregates passed by keyword precede the standard ones.
    """
    return summarise(
        view if where is None else view.filter(where),
        by,
        **extra_aggs,
        n_rides="count(*)",
        total_fare=decimal_sum("fare"),
        total_discount=decimal_sum("discount_amount", scale=2),
        avg_rating=mean_as_double("ride_rating"),
        avg_distance=mean_as_double("distance_km"),
        avg_speed=mean_as_double("speed_kmh"),
    )


def revenue_by_region_month(
    view: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Aggregate metrics by region and month. Cities with no known region are grouped together."""
    return aggregate_view_metrics(view, ["region", "year", "month"], where)


def summarize_promotions_by_type(
    view: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Aggregate metrics by promo type, including each type's `ride_share`."""
    # The unpartitioned window is safe: it has one row for each of the three promo types.
    total_rides = F.sum("n_rides").over(Window.partitionBy())
    metrics = aggregate_view_metrics(view, ["promo_type"], where)
    return metrics.withColumn("ride_share", col("n_rides") / total_rides)


def summarize_ride_characteristics(
    view: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Aggregate metrics by the weekend and long-ride flags."""
    return aggregate_view_metrics(view, ["is_weekend", "long_ride"], where)


def driver_performance(
    view: DataFrame, drivers: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Return each driver's active days, revenue, mean ride rating and listed rating.

    Driver attributes are joined after aggregation. Grouping by the view's own driver columns
    would join every ride to its driver first.
    """
    metrics = aggregate_view_metrics(
        view, ["driver_id"], where, active_days="count(DISTINCT date)"
    )
    driver_attributes = rename_columns(drivers, DRIVER_ALIASES).select(
        "driver_id", "driver_name", "active_status", "driver_avg_rating"
    )
    return driver_attributes.join(metrics, "driver_id")


def summarize_activity_by_city_and_status(view: DataFrame) -> DataFrame:
    """Return counts, totals and the latest date by city and driver status, for feed monitoring."""
    return summarise(
        view,
        ["ride_city", "active_status"],
        n_rides="count(*)",
        n_drivers="count(DISTINCT driver_id)",
        last_date="max(date)",
        total_fare=decimal_sum("fare"),
        total_discount=decimal_sum("discount_amount", scale=2),
    )


def query_view(
    store: TableStore, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Publish the store's star schema as `v_rides_analytics` and run a SQL query.

    `parameters` are bound to `:name` markers, so dashboards never interpolate values into SQL.
    """
    publish_view(store)
    return store.spark.sql(sql, args=dict(parameters or {}))
