"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrameWriter, Row

from kerbside.queries.catalog import get_entry_points
from kerbside.session import build_session
from kerbside.sources.store import TableStore
from tests import datasets
from tests.comparison import get_physical_plan

# Each example runs a Spark job, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Config key that tags large-scale runs so their write plans are captured. Micro-batches inherit it.
RUN_NAME = "kerbside.tests.run"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The tests run thousands of tiny jobs, so share the codegen cache across sessions.
            "spark.sql.artifact.isolation.enabled": "false",
            # Rendering the full plan after every stage takes longer than running the query.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_scale(spark):
    """Return a session that plans queries on small tables as if they were large."""
    return datasets.create_session(spark, datasets.LARGE_SCALE_CONFIG)


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


class EntryPointResult(NamedTuple):
    """An entry point's output, the physical plans of its writes and output, and its input path."""

    table: pa.Table
    plan: str
    data_dir: str

    def rows(self) -> list[Row]:
        return [Row(**values) for values in self.table.to_pylist()]


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "outcome" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request):
    """Start background runs of the entry points that the selected tests request via `outcome`.

    Jobs this small leave most cores idle, so they run concurrently with the other tests.
    """

    def run_entry_point(job, session, data_dir):
        result = get_entry_points()[job](session, data_dir)
        table = result.toArrow()
        write_plans = write_plans_by_run.pop(session.conf.get(RUN_NAME), [])
        return EntryPointResult(
            table, "\n".join([*write_plans, get_physical_plan(result)]), data_dir
        )

    def patched_writer_init(writer, df):
        if run_name := df.sparkSession.conf.get(RUN_NAME, None):
            write_plans_by_run[run_name].append(get_physical_plan(df))
        original_writer_init(writer, df)

    write_plans_by_run = defaultdict(list)
    original_writer_init = DataFrameWriter.__init__
    patch = pytest.MonkeyPatch()
    patch.setattr(DataFrameWriter, "__init__", patched_writer_init)
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if "outcome" in item.fixturenames:
            job, scenario = item.callspec.params["job"], item.callspec.params["outcome"]
            if (job, scenario) not in futures:
                data_fixture, overrides = datasets.SCENARIOS[scenario]
                session = datasets.create_session(
                    request.getfixturevalue("spark"), overrides
                )
                session.conf.set(RUN_NAME, f"{job} {scenario}" if overrides else "")
                data_dir = request.getfixturevalue(data_fixture)
                futures[job, scenario] = pool.submit(
                    run_entry_point, job, session, data_dir
                )
    yield futures
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.fixture(params=datasets.SCENARIOS)
def outcome(request, started_jobs, job):
    """Return the `EntryPointResult` for the entry point `job`, parametrized by scenario."""
    return started_jobs[job, request.param].result()


@pytest.fixture
def run_plans(large_scale, monkeypatch):
    """Capture the plans of writes, `collect` and `isEmpty` calls in the large-scale session."""
    plans, df_class = [], type(large_scale.range(0))

    def capture_plans(cls, method_name):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self if cls is df_class else self._df
            if df.sparkSession is large_scale:
                plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    large_scale.conf.set("spark.sql.maxMetadataStringLength", "10000")
    capture_plans(DataFrameWriter, "save")
    capture_plans(DataFrameWriter, "parquet")
    capture_plans(df_class, "collect")
    capture_plans(df_class, "isEmpty")
    return plans


@pytest.fixture
def csv_files(tmp_path):
    """Return the directories containing the valid ride and driver CSV files."""
    return datasets.write_csv_files(tmp_path)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
