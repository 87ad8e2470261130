"""Tests that feeds produce the same tables regardless of batching, ordering or replay."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest

from kerbside.operators.constraints import ConstraintError
from kerbside.operators.versions import filter_by_incoming_keys
from kerbside.plans import daily_revenue, feeds, history, star, warehouse
from kerbside.plans.view import publish_view
from kerbside.queries import warehouse as jobs
from kerbside.queries import warehouse_sql
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table
from tests.comparison import (
    assert_rows,
    assert_same_table,
    get_physical_plan,
    run_sql,
    find_file_scans,
)
from tests.datasets import (
    make_feed_record,
    generate_edge_case_tables,
    create_input_df,
    make_staged_driver,
    make_staged_ride,
)

MARCH, APRIL = date(2024, 3, 5), date(2024, 4, 5)


def split_into_overlapping_batches(spark, name):
    """Split the edge-case feed into random overlapping batches, so some records arrive twice."""
    rows = generate_edge_case_tables()[name]
    random.Random(1).shuffle(rows)
    third = len(rows) // 3
    batches = rows[2 * third :], rows[: third + 10], rows[third:]
    return [create_input_df(spark, name, batch) for batch in batches]


def build_star_schema(
    store, rides, drivers=(make_staged_driver(1),), partitioning=warehouse.BY_MONTH
):
    rides = create_input_df(store.spark, "rides_staged", rides)
    drivers = create_input_df(store.spark, "drivers_staged", drivers)
    return warehouse.build_star(store, rides, drivers, partitioning=partitioning)


@pytest.fixture
def awkward_star(store):
    tables = generate_edge_case_tables()
    return build_star_schema(store, tables["rides_staged"], tables["drivers_staged"])


def test_ride_merge_is_independent_of_batching(spark, awkward_dir, awkward_star):
    for batch in split_into_overlapping_batches(spark, "ride_feed"):
        feeds.merge_rides(awkward_star, batch)
        awkward_star.commit()

    fact = feeds.read_fact_with_origin(awkward_star)
    assert_same_table(fact, run_sql(awkward_dir, warehouse_sql.MERGE_RIDE_FEED_SQL))
    warehouse.validate(awkward_star)
    assert publish_view(awkward_star).count() == fact.count()
    assert fact.join(awkward_star.read(warehouse.REJECTED_RIDES), "ride_id").isEmpty()

    full_feed = read_table(spark, awkward_dir, "ride_feed")
    validated = star.with_rejection_reasons(
        full_feed, read_table(spark, awkward_dir, "drivers_staged")
    )
    quarantine = awkward_star.read(feeds.REJECTED_RIDE_ARRIVALS)
    assert_same_table(quarantine, validated.filter("reasons != ''"))


def test_driver_upsert_is_independent_of_batching(spark, awkward_dir, awkward_star):
    before = awkward_star.read(star.DIM_DRIVERS)
    for batch in split_into_overlapping_batches(spark, "driver_feed"):
        feeds.upsert_drivers(awkward_star, batch)

    after = awkward_star.read(star.DIM_DRIVERS)
    expected = run_sql(awkward_dir, warehouse_sql.UPSERT_DRIVERS_SQL)
    assert_same_table(feeds.classify_driver_changes(before, after), expected)
    assert after.join(
        awkward_star.read(warehouse.REJECTED_DRIVERS), "driver_id"
    ).isEmpty()


@pytest.mark.parametrize("partitioning", [None, warehouse.BY_MONTH])
def test_insert_and_update_do_not_rewrite_existing_files(spark, store, partitioning):
    build_star_schema(
        store,
        [make_staged_ride(1, day=MARCH), make_staged_ride(2, day=APRIL)],
        partitioning=partitioning,
    )
    before = set(store.read(star.FACT).inputFiles())
    updated_ride = make_staged_ride(1, day=APRIL, city="Austin", fare=None)
    feed = [
        make_feed_record(1, 10, updated_ride),
        make_feed_record(2, 10, make_staged_ride(3)),
    ]
    feeds.merge_rides(store, create_input_df(spark, "ride_feed", feed))

    after = set(store.read(star.FACT).inputFiles())
    assert before < after and spark.read.parquet(*after - before).count() == 2
    assert_rows(
        feeds.read_fact_with_origin(store).select("ride_id", "date", "fare", "origin"),
        [
            (1, APRIL, None, "updated"),
            (2, APRIL, 20, "kept"),
            (3, MARCH, 20, "inserted"),
        ],
    )
    assert_rows(store.read(star.DIM_CITY).select("city"), [("Miami",), ("Austin",)])


def test_single_old_key_does_not_widen_scan_range(large_scale, store):
    existing = store.replace("rides", large_scale.range(100_000).toDF("ride_id"))
    incoming = (
        large_scale.range(99_900, 100_100)
        .union(large_scale.range(5, 6))
        .toDF("ride_id")
    )
    result = filter_by_incoming_keys(
        large_scale.read.parquet(*existing.inputFiles()), incoming, ["ride_id"]
    )
    assert result.count() == 101
    assert re.search(
        r"ride_id#\w+ <= 5\).*ride_id#\w+ >= 99900\)", get_physical_plan(result)
    )


def test_merge_fails_on_primary_key_violation(spark, store):
    build_star_schema(store, [make_staged_ride(1)])
    store.append(star.DIM_CITY, store.read(star.DIM_CITY))
    with pytest.raises(ConstraintError, match="dim_city: primary_key"):
        feeds.merge_rides(
            store,
            create_input_df(
                spark, "ride_feed", [make_feed_record(1, 1, make_staged_ride(2))]
            ),
        )


def test_merge_avoids_recomputation(large_scale, run_plans, store):
    build_star_schema(store, [make_staged_ride(1), make_staged_ride(2, city=None)])
    feed = create_input_df(
        large_scale,
        "ride_feed",
        [make_feed_record(n, 1, make_staged_ride(n)) for n in (1, 2)],
    )
    feeds.merge_rides(TableStore(large_scale, store.root), feed)

    # One scan each for the feed's IDs, dimension values, hot keys and latest versions.
    assert len(find_file_scans(run_plans, " EqualTo(reasons,)")) == 4
    assert len(find_file_scans(run_plans, f"/{warehouse.REJECTED_RIDES}/")) == 1
    (validation_plan,) = [plan for plan in run_plans if "foreign_key" in plan]
    # One scan each for the merged rides and the dimension.
    assert len(find_file_scans([validation_plan], "promo_code:string")) == 2


def test_merge_validates_all_incoming_rides_and_only_referenced_keys(spark, store):
    def merge(*records):
        feeds.merge_rides(store, create_input_df(spark, "ride_feed", records))

    build_star_schema(store, [make_staged_ride(1, city="Austin")])
    store.append(star.DIM_CITY, spark.createDataFrame([("Austin",), (None,)], ["city"]))
    record = make_feed_record(1, 1, make_staged_ride(2))
    merge(
        record,
        record,
        make_feed_record(2, 1, make_staged_ride(None)),
        make_feed_record(3, 2, make_staged_ride(2, city=None)),
    )
    merge()
    fact = feeds.read_fact_with_origin(store).select("ride_id", "city", "origin")
    assert_rows(fact, [(1, "Austin", "kept"), (2, "Miami", "inserted")])
    assert_rows(
        store.read(feeds.REJECTED_RIDE_ARRIVALS).select("arrival_id"), [(2,), (3,)]
    )

    store.append(star.FACT, store.read(star.FACT).filter("ride_id = 2"))
    with pytest.raises(ConstraintError, match=r"^fact_rides: primary_key [^;]*$"):
        merge(record)


def test_driver_history_is_independent_of_batching(spark, awkward_dir, store):
    history.init_history(store, read_table(spark, awkward_dir, "drivers_staged"))
    for batch in split_into_overlapping_batches(spark, "driver_feed"):
        history.apply_driver_feed(store, batch)
    expected = run_sql(awkward_dir, warehouse_sql.DRIVER_HISTORY_SQL)
    assert_same_table(store.read(history.DRIVER_HISTORY), expected)


def test_timestamp_tiebreak_can_remove_history_versions(spark, store):
    active = make_staged_driver(1)
    suspended = make_staged_driver(1, status="Suspended")
    history.init_history(store, create_input_df(spark, "drivers_staged", [active]))
    for feed, statuses in [
        (
            [make_feed_record(1, 10, suspended), make_feed_record(2, 20, active)],
            ["Active", "Suspended", "Active"],
        ),
        ([make_feed_record(3, 10, active)], ["Active"]),
    ]:
        history.apply_driver_feed(store, create_input_df(spark, "driver_feed", feed))
        result = store.read(history.DRIVER_HISTORY)
        assert_rows(result.select("version", "active_status"), enumerate(statuses, 1))
        assert_rows(
            result.filter("valid_to IS NULL").select("version"), [(len(statuses),)]
        )


def test_uncommitted_merge_is_not_visible_to_other_readers(spark, store):
    build_star_schema(store, [make_staged_ride(1)])
    correction = make_feed_record(1, 1, make_staged_ride(1, fare=5))
    feeds.merge_rides(store, create_input_df(spark, "ride_feed", [correction]))
    assert_rows(TableStore(spark, store.root).read(star.FACT).select("fare"), [(20,)])


def test_readmit_rejected_rides_is_idempotent(spark, awkward_dir, store):
    readmitted = jobs.readmit_rejected_rides(spark, awkward_dir, store.root).select(
        "ride_id"
    )
    assert jobs.readmit_rejected_rides(spark, awkward_dir, store.root).isEmpty()

    reopened_store = TableStore(spark, store.root)
    warehouse.validate(reopened_store)
    fact = reopened_store.read(star.FACT)
    rejected = reopened_store.read(warehouse.REJECTED_RIDES)
    staged = read_table(spark, awkward_dir, "rides_staged")
    assert_same_table(
        fact.select(*staged.columns).union(rejected.select(*staged.columns)), staged
    )
    assert_same_table(
        fact.join(readmitted, "ride_id"),
        star.fact_rides(staged.join(readmitted, "ride_id")),
    )


def test_incremental_daily_revenue_matches_full_rebuild(spark, store, tmp_path):
    staged = create_input_df(
        spark, "rides_staged", [make_staged_ride(1), make_staged_ride(2, city="Austin")]
    )
    latest_rides = [
        make_staged_ride(1, fare=None),
        make_staged_ride(2, day=APRIL),
        make_staged_ride(3, day=APRIL),
    ]
    stale_record = make_feed_record(9, 5, make_staged_ride(1, fare=99))
    feed = create_input_df(
        spark,
        "ride_feed",
        [make_feed_record(n, 10, ride) for n, ride in enumerate(latest_rides)],
    )
    daily_revenue.write_daily_revenue(store, staged)

    assert_rows(
        daily_revenue.apply_ride_feed(store, feed, staged),
        [
            (MARCH, "Miami", 1, 1, 20, 0),
            (MARCH, "Austin", 1, 0, 20, 0),
            (APRIL, "Miami", 0, 2, 0, 40),
        ],
    )
    replayed_feed = feed.union(create_input_df(spark, "ride_feed", [stale_record]))
    assert daily_revenue.apply_ride_feed(store, replayed_feed, staged).isEmpty()

    rebuilt = TableStore(spark, str(tmp_path / "rebuilt"))
    daily_revenue.write_daily_revenue(
        rebuilt, create_input_df(spark, "rides_staged", latest_rides)
    )
    assert_same_table(
        daily_revenue.read_daily_totals(store), daily_revenue.read_daily_totals(rebuilt)
    )


def test_feed_can_be_reapplied_after_daily_revenue_overwrite(spark, store):
    staged = create_input_df(spark, "rides_staged", [make_staged_ride(1)])
    feed = create_input_df(
        spark, "ride_feed", [make_feed_record(1, 10, make_staged_ride(1, fare=25))]
    )
    for _ in range(2):
        daily_revenue.write_daily_revenue(store, staged)
        changes = daily_revenue.apply_ride_feed(store, feed, staged)
        assert_rows(changes, [(MARCH, "Miami", 1, 1, 20, 25)])
