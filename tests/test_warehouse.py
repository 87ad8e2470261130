"""Tests for star schema loads: constraints, failure recovery and the view's query plans."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.operators.constraints import ConstraintError
from kerbside.plans import feeds, star, warehouse
from kerbside.plans.end_to_end import load_files
from kerbside.plans.view import VIEW_NAME, publish_catalog_view, publish_view
from kerbside.queries import streams
from kerbside.rules import FIXED, PromoRule
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table
from tests.comparison import (
    assert_rows,
    assert_same_table,
    get_physical_plan,
    find_file_scans,
)
from tests.datasets import (
    LARGE_SCALE_CONFIG,
    RIDES_CSV,
    make_feed_record,
    create_input_df,
    create_session,
    make_staged_driver,
    make_staged_ride,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_staging_dfs(spark, rides, drivers=(make_staged_driver(1),)):
    return create_input_df(spark, "rides_staged", rides), create_input_df(
        spark, "drivers_staged", drivers
    )


def get_published_ride_ids(store):
    fact = TableStore(store.spark, store.root).read(star.FACT)
    return sorted(row.ride_id for row in fact.collect())


@pytest.fixture(scope="module")
def monthly_star(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("monthly")))
    rides = [make_staged_ride(month, day=date(2024, month, 5)) for month in (1, 2, 3)]
    return warehouse.build_star(
        store, *create_staging_dfs(spark, rides), partitioning=warehouse.BY_MONTH
    )


def test_load_accepts_valid_staging_and_rejects_invalid_staging(spark, store):
    report = warehouse.load_star_if_valid(
        store, *create_staging_dfs(spark, [make_staged_ride(1)])
    )
    assert_rows(report.drop("rule"), [(0, True)] * 8)
    paths_before = set(Path(store.root).rglob("*"))

    overflow_ride = make_staged_ride(2, fare=1_000_000, minutes=1)
    report = warehouse.load_star_if_valid(
        store, *create_staging_dfs(spark, [overflow_ride, make_staged_ride(3)])
    )
    assert_rows(report.filter("n_violations > 0"), [("revenue_per_min_fits", 1, False)])
    assert set(Path(store.root).rglob("*")) == paths_before
    assert get_published_ride_ids(store) == [1]


@pytest.mark.parametrize(
    ("rides", "drivers", "message"),
    [
        (
            [make_staged_ride(1), make_staged_ride(1)],
            [make_staged_driver(1)],
            "fact_rides: primary_key",
        ),
        (
            [],
            [make_staged_driver(1), make_staged_driver(1, "Bo Chen")],
            "dim_drivers: primary_key",
        ),
        ([], [make_staged_driver(None)], "dim_drivers: primary_key"),
    ],
)
def test_star_with_primary_key_violation_is_not_published(
    spark, store, rides, drivers, message
):
    with pytest.raises(ConstraintError, match=message):
        warehouse.build_star(store, *create_staging_dfs(spark, rides, drivers))
    assert TableStore(spark, store.root).names() == []


def test_validation_rejects_floating_point_fares(spark, store):
    rides, _ = create_staging_dfs(spark, [make_staged_ride(1)])
    store.replace(
        star.FACT, star.fact_rides(rides.withColumn("fare", rides.fare.cast("double")))
    )
    with pytest.raises(ConstraintError, match="fact_rides: declared"):
        warehouse.validate(store)


def test_violations_are_reported_by_constraint_type(spark, store):
    rides, drivers = create_staging_dfs(
        spark,
        [make_staged_ride(1, driver_id=9), make_staged_ride(2, city=None)],
        [make_staged_driver(1, None)],
    )
    store.replace(star.FACT, star.fact_rides(rides))
    store.replace(star.DIM_DRIVERS, drivers)
    store.replace(star.DIM_CITY, star.dim_city(rides))
    assert_rows(
        warehouse.find_integrity_violations(store),
        [
            ("dim_drivers", "foreign_key", "9"),
            ("dim_drivers", "name_required", "1"),
            ("dim_city", "required_in_fact", None),
        ],
    )


def test_dimensions_with_identical_key_values_are_validated_independently(spark, store):
    day = "2024-03-05"
    rides, _ = create_staging_dfs(
        spark, [make_staged_ride(1, city=day), make_staged_ride(2, city="", day=None)]
    )
    for name, dimension_df in star.build_ride_dimensions(
        rides.filter("ride_id = 2")
    ).items():
        store.replace(name, dimension_df)
    store.append(
        star.DIM_PROMO, spark.createDataFrame([(day,), (day,), (None,)], ["promo_code"])
    )
    promo_violations = [
        ("dim_promo", "primary_key", day),
        ("dim_promo", "primary_key", None),
    ]
    assert_rows(warehouse.find_integrity_violations(store), promo_violations)

    store.replace(star.FACT, star.fact_rides(rides.union(rides.filter("ride_id = 1"))))
    assert_rows(
        warehouse.find_integrity_violations(store),
        [
            *promo_violations,
            ("fact_rides", "primary_key", "1"),
            ("dim_city", "foreign_key", day),
            ("dim_date", "foreign_key", day),
            ("dim_date", "required_in_fact", None),
        ],
    )


def test_load_scans_staging_only_to_validate_and_write(
    large_scale, run_plans, tmp_path
):
    tables = {
        "rides_staged": [make_staged_ride(1)],
        "drivers_staged": [make_staged_driver(1)],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    large_scale.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    store = TableStore(large_scale, str(tmp_path / "store"))
    warehouse.build_star(
        store, *(read_table(large_scale, data_dir, name) for name in tables)
    )
    assert len(find_file_scans(run_plans, "/rides_staged.parquet")) == 2
    (validation_plan,) = [plan for plan in run_plans if "foreign_key" in plan]
    assert len(find_file_scans([validation_plan], f"/{star.FACT}/")) == 2


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_dimensions_and_oversized_measures_cover_all_staged_rows(
    spark, store, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rides, drivers = (
        read_table(spark, data_dir, f"{x}_staged") for x in ("rides", "drivers")
    )
    warehouse.build_star(store, rides, drivers, partitioning=warehouse.BY_MONTH)
    for name, expected in star.build_ride_dimensions(rides).items():
        assert_same_table(store.read(name), expected)
    oversized = star.oversized_measures(star.filter_accepted_rides(rides, drivers))
    assert_same_table(store.read(warehouse.OVERSIZED_MEASURES), oversized)
    assert oversized.isEmpty() == rides.isEmpty()


def test_failed_rebuild_leaves_previous_star_intact(spark, store, monkeypatch):
    warehouse.build_star(store, *create_staging_dfs(spark, [make_staged_ride(1)]))
    new_staging_dfs = create_staging_dfs(spark, [make_staged_ride(2, city="Austin")])
    original_replace = store.replace

    def fail_on_dim_city(name, *args):
        if name == star.DIM_CITY:
            raise SimulatedCrash
        return original_replace(name, *args)

    monkeypatch.setattr(store, "replace", fail_on_dim_city)
    with pytest.raises(SimulatedCrash):
        warehouse.build_star(store, *new_staging_dfs)
    assert get_published_ride_ids(store) == [1]
    warehouse.validate(TableStore(spark, store.root))

    warehouse.build_star(TableStore(spark, store.root), *new_staging_dfs)
    assert get_published_ride_ids(store) == [2]


def test_load_resumes_from_each_failed_commit(spark, csv_files, tmp_path, monkeypatch):
    root, attempts = str(tmp_path / "stopped"), []

    class FailOnFirstAttemptStore(TableStore):
        def commit(self, **notes):
            if self.root == root:
                attempts.extend(notes)
                if attempts.count(attempts[-1]) == 1:
                    raise SimulatedCrash
            return super().commit(**notes)

    with monkeypatch.context() as patch:
        patch.setattr("kerbside.plans.end_to_end.TableStore", FailOnFirstAttemptStore)
        for _ in range(3):
            with pytest.raises(SimulatedCrash):
                load_files(spark, *csv_files, root)
        load_files(spark, *csv_files, root)
        resumed_df = load_files(spark, *csv_files, root)

    assert (
        attempts[::2]
        == attempts[1::2]
        == ["exported_from", "staged_from", "star_built_from"]
    )
    assert_same_table(
        resumed_df, load_files(spark, *csv_files, str(tmp_path / "straight"))
    )


def test_changed_rules_or_files_trigger_reload(spark, csv_files, store):
    load_files(spark, *csv_files, store.root)
    rules = {"OTHER15": PromoRule(FIXED, discount_fixed_amount=Decimal(15))}
    view = load_files(spark, *csv_files, store.root, rules)
    assert_rows(
        view.filter("discount_amount > 0").select("ride_id", "discount_amount"),
        [(7, 15)],
    )
    assert TableStore(spark, store.root).version == 4

    header = RIDES_CSV.splitlines()[0]
    Path(csv_files[0], "late.csv").write_text(
        f"{header}\n9,105,Miami,3/1/2025,1,2,3,4,\n"
    )
    assert load_files(spark, *csv_files, store.root, rules).count() == 9


def test_calendar_filter_on_view_prunes_fact_partitions(monthly_star):
    february_rides = (
        publish_view(monthly_star).filter("month_name = 'Feb'").select("ride_id")
    )
    assert "dynamicpruningexpression(ride_month" in get_physical_plan(february_rides)
    assert_rows(february_rides, [(2,)])


def test_view_eliminates_unused_driver_join(large_scale, monthly_star):
    view = publish_view(TableStore(large_scale, monthly_star.root))
    assert "name#" in get_physical_plan(view.select("driver_name"))

    plan = get_physical_plan(view.filter("fare > 10").select("region"))
    assert "driver_id" not in plan
    assert "GreaterThan(fare,10" in plan


def test_publish_view_does_not_scan_fact_even_with_broadcast_disabled(
    spark, large_scale, store
):
    warehouse.build_star(store, *create_staging_dfs(spark, [make_staged_ride(1)]))
    for path in Path(store.root, star.FACT).rglob("*.parquet"):
        # Corrupt the file so that any scan fails.
        path.write_bytes(b"not a table")
    assert len(publish_view(TableStore(large_scale, store.root)).columns) == 33


@pytest.mark.parametrize("partitioning", [None, warehouse.BY_MONTH])
def test_session_and_catalog_views_show_latest_committed_data(
    spark, store, partitioning
):
    def assert_view_rows(*expected):
        assert_rows(
            spark.table(VIEW_NAME).select("ride_id", "fare", "driver_name"), expected
        )
        assert_same_table(
            reader_session.table(f"bi.{VIEW_NAME}"), spark.table(VIEW_NAME)
        )

    spark.sql("CREATE DATABASE IF NOT EXISTS bi")
    reader_session = spark.newSession()
    old_name = "Ana Diaz"
    new_name = "Bo Chen"
    rides = [
        make_staged_ride(1),
        make_staged_ride(2, driver_id=2, day=date(2025, 1, 1)),
    ]
    warehouse.build_star(
        store, *create_staging_dfs(spark, rides), partitioning=partitioning
    )
    publish_view(store)
    publish_catalog_view(store, "bi")

    writer = TableStore(spark.newSession(), store.root)
    ride_feed = [
        make_feed_record(1, 1, make_staged_ride(1, fare=5)),
        make_feed_record(2, 1, make_staged_ride(3, city="Waco")),
    ]
    feeds.merge_rides(writer, create_input_df(writer.spark, "ride_feed", ride_feed))
    assert_view_rows((1, 20, old_name))
    writer.commit()
    assert_view_rows((1, 5, old_name), (3, 20, old_name))

    driver_feed = [
        make_feed_record(n, 1, make_staged_driver(n, new_name)) for n in (1, 2)
    ]
    feeds.upsert_drivers(
        writer, create_input_df(writer.spark, "driver_feed", driver_feed)
    )
    feeds.reprocess_rejected_rides(writer)
    writer.commit()
    assert_view_rows((1, 5, new_name), (2, 20, new_name), (3, 20, new_name))

    warehouse.build_star(
        TableStore(spark, store.root), *create_staging_dfs(spark, [make_staged_ride(4)])
    )
    assert_view_rows((4, 20, old_name))


def test_view_reflects_streaming_commits_and_ignores_previous_store(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", {"ride_feed": [make_feed_record(1, 1, make_staged_ride(2))]}
    )
    previous_store = TableStore(spark, str(tmp_path / "left"))
    for target_store in (previous_store, store):
        publish_view(
            warehouse.build_star(
                target_store, *create_staging_dfs(spark, [make_staged_ride(1)])
            )
        )
    streams.stream_load_fact(spark, data_dir, store.root)
    previous_store.commit()
    assert_rows(spark.table(VIEW_NAME).select("ride_id"), [(1,), (2,)])


def test_catalog_view_spreads_skewed_driver_key_across_partitions(spark, store):
    rides = [make_staged_ride(n, driver_id=n % 50 if n % 3 else 1) for n in range(6000)]
    warehouse.build_star(
        store,
        *create_staging_dfs(spark, rides, [make_staged_driver(n) for n in range(50)]),
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS bi")
    publish_catalog_view(store, "bi", "skewed")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    view = create_session(spark, LARGE_SCALE_CONFIG | settings).table("bi.skewed")
    partition_sizes = [
        row["count"] for row in view.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 900


def test_fact_table_is_built_without_shuffle(spark, small_sample_dir):
    rides = read_table(spark, small_sample_dir, "rides_staged")
    drivers = read_table(spark, small_sample_dir, "drivers_staged")
    plan = get_physical_plan(
        star.fact_rides(star.filter_accepted_rides(rides, drivers))
    )
    assert "partitioning" not in plan
