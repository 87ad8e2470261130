"""Tests that streaming jobs produce the same tables regardless of batching and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.queries import streams, streams_sql
from kerbside.schemas import INPUT_TABLES
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore
from kerbside.sources.tables import stream_table
from kerbside.streaming import cleaning, sinks
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.datasets import (
    make_feed_record,
    generate_edge_case_tables,
    create_session,
    make_staged_ride,
    write_rows,
)

STREAMED_TABLES = ("rides_raw", "ride_feed", "driver_feed")
JOBS = [
    name
    for name in vars(streams)
    if name.startswith("stream_") and name != "stream_table"
]
N_DELIVERIES = 3


def deliver(data_dir: Path, batch_index: int | None) -> None:
    """Write one batch of each streamed table.

    If ``batch_index`` is None, write the static tables and create empty stream folders instead.
    """
    tables = generate_edge_case_tables()
    for name in INPUT_TABLES:
        path = data_dir / f"{name}.parquet"
        if name in STREAMED_TABLES and batch_index is not None:
            random.Random(1).shuffle(tables[name])
            write_rows(
                path / f"{batch_index}.parquet",
                name,
                tables[name][batch_index::N_DELIVERIES],
            )
        elif name in STREAMED_TABLES:
            path.mkdir(parents=True)
        elif batch_index is None:
            write_rows(path, name, tables[name])


def compute_expected_result(data_dir, job):
    return run_sql(str(data_dir), getattr(streams_sql, f"{job.upper()}_SQL"))


@pytest.fixture(scope="module")
def restarted_runs(spark, tmp_path_factory):
    """Yield a future per job that resolves to its initial and final results.

    The initial result is for empty input. The final result follows a restart for each batch
    and a replay of the last batch.
    """

    def run_with_restarts(job, job_dir):
        def run_job():
            return getattr(streams, job)(
                session, str(job_dir / "in"), str(job_dir / "out")
            ).toArrow()

        session = create_session(spark, {"spark.sql.shuffle.partitions": "2"})
        deliver(job_dir / "in", None)
        initial_result = run_job()
        for batch_index in range(N_DELIVERIES):
            deliver(job_dir / "in", batch_index)
            run_job()
        # Simulate a crash after the last batch is written but before Spark updates its commit log.
        (commits_dir,) = (job_dir / "out").glob("_checkpoints/*/commits")
        for name in (f"{N_DELIVERIES - 1}", f".{N_DELIVERIES - 1}.crc"):
            (commits_dir / name).unlink()
        return initial_result, run_job()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp(job))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_restarts_and_batch_replay_are_idempotent(restarted_runs, awkward_dir, job):
    initial_result, final_result = restarted_runs[job].result()
    assert (
        initial_result.num_rows == 0
        and initial_result.column_names == final_result.column_names
    )
    assert_same_table(final_result, compute_expected_result(awkward_dir, job))


@pytest.mark.parametrize("job", JOBS)
def test_batch_that_fails_before_commit_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, job
):
    def run_job():
        return getattr(streams, job)(
            session, str(tmp_path / "in"), str(tmp_path / "out")
        )

    class FailOnCommitStore(TableStore):
        def commit(self, **notes):
            if self.root == str(tmp_path / "out"):
                raise RuntimeError("killed for the test")
            return super().commit(**notes)

    session = create_session(spark, {"spark.sql.shuffle.partitions": "2"})
    for batch_index in (None, 0):
        deliver(tmp_path / "in", batch_index)
    run_job()
    deliver(tmp_path / "in", 1)
    if job == "stream_clean_rides":
        # Spark's file sink handles its own commits. Simulate the crash by keeping the data files
        # and deleting the batch's entries from the sink metadata log and the commit log.
        run_job()
        for name in (
            "_spark_metadata/1",
            "_spark_metadata/.1.crc",
            "commits/1",
            "commits/.1.crc",
        ):
            next((tmp_path / "out").rglob(name)).unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(sinks, "TableStore", FailOnCommitStore)
            run_job()
    assert_same_table(run_job(), compute_expected_result(tmp_path / "in", job))


def test_single_ride_batch_writes_one_driver_totals_row(spark, tmp_path, store):
    def ingest_and_list_files(file_name, rides):
        feed = [make_feed_record(ride[0], 1, ride) for ride in rides]
        write_rows(tmp_path / "ride_feed.parquet" / file_name, "ride_feed", feed)
        return set(
            streams.stream_driver_totals(spark, str(tmp_path), store.root).inputFiles()
        )

    for table in ("driver_feed", "drivers_staged"):
        write_rows(tmp_path / f"{table}.parquet", table, [])
    before = ingest_and_list_files(
        "0.parquet", [make_staged_ride(n, driver_id=n) for n in range(30)]
    )
    after = ingest_and_list_files("1.parquet", [make_staged_ride(99, driver_id=5)])
    assert before < after
    assert_rows(
        spark.read.parquet(*after - before).select("driver_id", "n_rows"), [(5, 2)]
    )


def test_rejects_tables_from_another_checkpoint(spark, awkward_dir, store):
    store.commit(last_batch_of_feed_health=("an earlier query", 7))
    with pytest.raises(StreamingQueryException, match="lost the checkpoint"):
        streams.stream_feed_health(spark, awkward_dir, store.root)


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for batch_index in (None, *range(N_DELIVERIES)):
        deliver(data_dir, batch_index)
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    feed = stream_table(spark, str(data_dir), "ride_feed", files_per_batch=1)
    query = cleaning.start_deduplication(feed, output_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    store = TableStore(spark, output_dir)
    assert len(store.locations(cleaning.DISTINCT_RECORDS_TABLE)) == N_DELIVERIES
    records = store.read(cleaning.DISTINCT_RECORDS_TABLE)
    assert_same_table(records, compute_expected_result(data_dir, "stream_dedup_rides"))
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )


def test_long_running_stream_compacts_output_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    rows = [(f"town {n}", None) for n in range(sinks.COMPACT_EVERY + 1)]
    for batch_index, row in enumerate(rows):
        write_rows(
            tmp_path / "city_aliases.parquet" / f"{batch_index}.parquet",
            "city_aliases",
            [row],
        )
    scratch_files = []

    def append_batch(store, batch_df):
        materialized_df = materialize(batch_df)
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in materialized_df.inputFiles()
        )
        store.declare("spellings", like=materialized_df)
        store.append("spellings", materialized_df)

    stream = stream_table(spark, str(tmp_path), "city_aliases", files_per_batch=1)
    sinks.stream_into_store(
        stream, str(tmp_path / "out"), "spellings", append_batch
    ).awaitTermination()

    store = TableStore(spark, str(tmp_path / "out"))
    assert len(store.locations("spellings")) == 2
    assert_rows(store.read("spellings"), rows)
    assert len(scratch_files) == len(rows) and not any(map(Path.exists, scratch_files))
