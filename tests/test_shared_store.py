"""Check that jobs sharing a store never lose or duplicate rows, regardless of execution order."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.plans import daily_revenue, star, warehouse
from kerbside.queries.catalog import get_entry_points
from kerbside.sources.store import TableStore
from tests.comparison import assert_rows
from tests.datasets import (
    make_feed_record,
    make_staged_driver,
    make_staged_ride,
    write_tables,
)

# Ride 2 is quarantined until its driver arrives, ride 3 until it is corrected, and ride 4 permanently.
TABLES = {
    "rides_staged": [
        make_staged_ride(1),
        make_staged_ride(2, driver_id=2),
        make_staged_ride(3, city=None),
        make_staged_ride(4, driver_id=9),
    ],
    "drivers_staged": [make_staged_driver(1)],
    "ride_feed": [
        make_feed_record(n, 1, make_staged_ride(n, fare=100)) for n in (1, 3, 5)
    ],
    "driver_feed": [make_feed_record(1, 1, make_staged_driver(2))],
}

# Maps each job sequence to the ride IDs expected in the fact table.
JOB_SEQUENCES = {
    "upsert_drivers revenue_by_region_month": [1, 2],
    "readmit_rejected_rides rejected_rides readmit_rejected_rides": [1, 2],
    "build_star_schema upsert_drivers rejected_rides readmit_rejected_rides": [1, 2],
    "rejected_rides upsert_drivers dim_city driver_performance readmit_rejected_rides": [
        1,
        2,
    ],
    "fact_rides merge_ride_feed upsert_drivers publish_rides_analytics rejected_rides": [
        1,
        3,
        5,
    ],
    "readmit_rejected_rides stream_load_fact merge_ride_feed adhoc_view_queries": [
        1,
        2,
        3,
        5,
    ],
}
REVENUE_JOB_SEQUENCES = [
    "stream_daily_revenue refresh_daily_revenue",
    "refresh_daily_revenue stream_daily_revenue refresh_daily_revenue",
]
DRIVERS_FIRST_SEQUENCE = "upsert_drivers stream_load_fact"


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """Yield a mapping from each job sequence to a future for its resulting store."""
    data_dir = write_tables(tmp_path_factory.mktemp("in"), TABLES)

    def run_jobs(jobs, root):
        session = spark.newSession()
        for job in jobs.split():
            get_entry_points()[job](session, data_dir, root)
        return TableStore(session, root)

    sequences = [*JOB_SEQUENCES, *REVENUE_JOB_SEQUENCES, DRIVERS_FIRST_SEQUENCE]
    with ThreadPoolExecutor(5) as pool:
        yield {
            jobs: pool.submit(run_jobs, jobs, str(tmp_path_factory.mktemp("out")))
            for jobs in sequences
        }


@pytest.mark.parametrize("jobs", JOB_SEQUENCES)
def test_rides_are_loaded_or_quarantined_and_drivers_are_preserved(stores, jobs):
    store = stores[jobs].result()
    warehouse.validate(store)
    assert_rows(store.read(star.FACT).select("ride_id"), zip(JOB_SEQUENCES[jobs]))
    quarantined_ids = {1, 2, 3, 4} - set(JOB_SEQUENCES[jobs])
    assert_rows(
        store.read(warehouse.REJECTED_RIDES).select("ride_id"), zip(quarantined_ids)
    )
    assert_rows(store.read(star.DIM_DRIVERS).select("driver_id"), [(1,), (2,)])


def test_stream_initializes_star_schema_with_existing_drivers(stores):
    drivers_df = stores[DRIVERS_FIRST_SEQUENCE].result().read(star.DIM_DRIVERS)
    assert_rows(drivers_df.select("driver_id"), [(1,), (2,)])


@pytest.mark.parametrize("jobs", REVENUE_JOB_SEQUENCES)
def test_batch_and_streaming_revenue_tables_are_independent(stores, jobs):
    def read_totals(table):
        totals_df = daily_revenue.read_daily_totals(stores[jobs].result(), table)
        return totals_df.select("n_rides", "total_fare")

    assert_rows(read_totals(daily_revenue.DAILY_REVENUE), [(5, 340)])
    assert_rows(read_totals(daily_revenue.FEED_REVENUE), [(3, 300)])
