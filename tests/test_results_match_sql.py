"""Compare each entry point that has reference SQL with DuckDB's result on the same tables."""

from __future__ import annotations

import importlib
import re

import pytest

from kerbside.queries.catalog import get_entry_points
from tests.comparison import assert_same_table, run_sql

# These return estimates, samples, fitted models or free-form output, and are tested in other modules.
WITHOUT_SQL = {
    "table_overview",
    "profile_numeric",
    "approx_numeric_profile",
    "approx_active_drivers",
    "scatter_sample",
    "robust_fare_fit",
    "adjusted_driver_ratings",
    "driver_clusters",
    "fare_model",
    "low_rating_model",
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize(
    "job", [name for name in get_entry_points() if name not in WITHOUT_SQL]
)
def test_result_matches_sql(job, outcome, empty_dir):
    sql_module = importlib.import_module(f"{get_entry_points()[job].__module__}_sql")
    expected = run_sql(outcome.data_dir, getattr(sql_module, f"{job.upper()}_SQL"))
    assert_same_table(outcome.table, expected)
    assert expected.num_rows or outcome.data_dir == empty_dir


@pytest.mark.parametrize("job", get_entry_points())
def test_plan_has_no_cross_join_or_row_at_a_time_python_udf(outcome):
    assert not UNSCALABLE_OPERATOR_PATTERN.search(outcome.plan)
