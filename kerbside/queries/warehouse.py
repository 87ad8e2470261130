"""Jobs that build the star schema from staging and update it incrementally from the feeds.

The feed jobs update the star schema in `output_dir`, building any missing tables first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.columns import union_with_label
from kerbside.plans import daily_revenue, dashboards, feeds, history, star, warehouse
from kerbside.plans.view import VIEW_NAME, publish_view, refresh_views
from kerbside.queries._inputs import open_output_store, staged, get_or_build_star
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import read_table


def star_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star schema only if staging passes validation; return violation counts per rule."""
    return warehouse.load_star_if_valid(
        open_output_store(spark, output_dir), *staged(spark, data_dir)
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema, quarantining invalid rows; return each table's row count."""
    store = warehouse.build_star(
        open_output_store(spark, output_dir), *staged(spark, data_dir)
    )
    return warehouse.count_table_rows(store)


def publish_rides_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the `v_rides_analytics` view, building the star schema if needed."""
    return publish_view(get_or_build_star(spark, data_dir, output_dir))


def live_analytics_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the view once, then apply both feeds; return a summary of the view at each stage."""

    def snapshot_view_summary() -> DataFrame:
        return materialize(
            dashboards.summarize_activity_by_city_and_status(spark.table(VIEW_NAME))
        )

    store = get_or_build_star(spark, data_dir, output_dir)
    publish_view(store)
    snapshots = {"published": snapshot_view_summary()}
    feeds.merge_rides(store, read_table(spark, data_dir, "ride_feed"))
    store.commit()
    snapshots["rides_merged"] = snapshot_view_summary()
    feeds.upsert_drivers(store, read_table(spark, data_dir, "driver_feed"))
    store.commit()
    snapshots["drivers_updated"] = snapshot_view_summary()
    return union_with_label("stage", snapshots)


def dim_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the driver dimension. Drivers with a null name are quarantined."""
    store = open_output_store(spark, output_dir)
    warehouse.write_drivers(store, read_table(spark, data_dir, "drivers_staged"))
    warehouse.validate(store)
    return store.commit().read(star.DIM_DRIVERS)


def dim_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the city dimension."""
    return _load_dimension(spark, data_dir, output_dir, star.DIM_CITY, star.dim_city)


def dim_promo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the promotion dimension."""
    return _load_dimension(spark, data_dir, output_dir, star.DIM_PROMO, star.dim_promo)


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the date dimension."""
    return _load_dimension(spark, data_dir, output_dir, star.DIM_DATE, star.dim_date)


def fact_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the fact table, storing rejected rides and measure overflows separately."""
    store = open_output_store(spark, output_dir)
    warehouse.write_rides(store, *staged(spark, data_dir))
    if any(name in store for name in star.DIMENSION_KEYS):
        warehouse.validate(store)
    return store.commit().read(star.FACT)


def rejected_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the staged rides that fail validation, with all rejection reasons."""
    store = open_output_store(spark, output_dir)
    warehouse.quarantine_rides(store, *staged(spark, data_dir))
    return (
        store.commit()
        .read(warehouse.REJECTED_RIDES)
        .select(*warehouse.REJECTION_COLUMNS)
    )


def oversized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rides with a measure that would overflow to null in the fact table."""
    return star.oversized_measures(star.filter_accepted_rides(*staged(spark, data_dir)))


def merge_ride_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, late and corrected rides into the fact table; return it with each row's origin."""
    store = get_or_build_star(spark, data_dir, output_dir, warehouse.BY_MONTH)
    feeds.merge_rides(store, read_table(spark, data_dir, "ride_feed"))
    return feeds.read_fact_with_origin(store.commit())


def upsert_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the driver feed into the dimension; return it with changes from staging labelled."""
    store = open_output_store(spark, output_dir)
    drivers = read_table(spark, data_dir, "drivers_staged")
    if star.DIM_DRIVERS not in store:
        warehouse.write_drivers(store, drivers)
        store.commit()
    feeds.upsert_drivers(store, read_table(spark, data_dir, "driver_feed"))
    return feeds.classify_driver_changes(
        star.filter_named_drivers(drivers), store.commit().read(star.DIM_DRIVERS)
    )


def driver_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the driver feed to the SCD Type 2 history; return all versions and validity periods."""
    store = open_output_store(spark, output_dir)
    if history.DRIVER_HISTORY not in store:
        history.init_history(store, read_table(spark, data_dir, "drivers_staged"))
        store.commit()
    history.apply_driver_feed(store, read_table(spark, data_dir, "driver_feed"))
    return store.commit().read(history.DRIVER_HISTORY)


def readmit_rejected_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the driver feed and reprocess rejected rides; return those moved to the fact table."""
    store = get_or_build_star(spark, data_dir, output_dir)
    feeds.upsert_drivers(store, read_table(spark, data_dir, "driver_feed"))
    recovered_rides = feeds.reprocess_rejected_rides(store)
    store.commit()
    return recovered_rides


def replay_rejected_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the ride and driver feeds, then replay rejected feed rides; return the fact table."""
    store = get_or_build_star(spark, data_dir, output_dir, warehouse.BY_MONTH)
    feeds.merge_rides(store, read_table(spark, data_dir, "ride_feed"))
    feeds.upsert_drivers(store, read_table(spark, data_dir, "driver_feed"))
    feeds.replay_rejected_arrivals(store)
    return feeds.read_fact_with_origin(store.commit())


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the ride feed to the stored daily revenue; return the days and cities that changed."""
    store = open_output_store(spark, output_dir)
    rides = read_table(spark, data_dir, "rides_staged")
    if daily_revenue.DAILY_REVENUE not in store:
        daily_revenue.write_daily_revenue(store, rides)
        store.commit()
    changed_totals = daily_revenue.apply_ride_feed(
        store, read_table(spark, data_dir, "ride_feed"), rides
    )
    store.commit()
    return changed_totals


def _load_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    store = open_output_store(spark, output_dir)
    store.after_commit(refresh_views)
    store.replace(name, build(read_table(spark, data_dir, "rides_staged")))
    if star.FACT in store:
        warehouse.validate(store)
    return store.commit().read(name)
