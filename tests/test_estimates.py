"""Tests comparing profiles, sketches and samples with brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kerbside.operators import profiling
from kerbside.plans import active_drivers, fares
from kerbside.schemas import RAW_DRIVERS, RAW_RIDES
from kerbside.sources.tables import read_table
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.datasets import create_df


def count_rows(data_dir, table):
    return run_sql(data_dir, f"SELECT 1 FROM {table}").num_rows


def read_finite_values(data_dir, table, column):
    sql = f"SELECT {column}::DOUBLE AS x FROM {table} WHERE isfinite(x) ORDER BY x"
    return run_sql(data_dir, sql)["x"].to_numpy()


@pytest.mark.parametrize("job", ["profile_numeric"])
def test_numeric_profile(outcome):
    profile = outcome.rows()
    assert len(profile) == 10
    for row in profile:
        values = read_finite_values(outcome.data_dir, row.table_name, row.variable)
        n_rows = count_rows(outcome.data_dir, row.table_name)
        assert row.n_missing == n_rows - len(values)
        if not n_rows:
            assert set(row[3:]) == {None}
            continue
        quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected_stats = (
            len(values) / n_rows,
            values.mean(),
            values.std(ddof=1),
            *quartiles,
        )
        assert row[3:-1] == pytest.approx(expected_stats, rel=1e-9)

        # A value on a bin edge may be counted in either adjacent bin.
        edges = np.linspace(values[0], values[-1], 6)[1:]
        tolerance = np.ptp(values) * 1e-12
        assert np.all(np.searchsorted(values, edges - tolerance) <= np.cumsum(row.hist))
        assert np.all(
            np.cumsum(row.hist) <= np.searchsorted(values, edges + tolerance, "right")
        )
        assert sum(row.hist) == len(values)


def test_profile_avoids_ranking_entire_column_with_extreme_values(spark, monkeypatch):
    def rank_spy(counts, by):
        ranked_row_counts.append(counts.count())
        return original_rank(counts, by)

    ranked_row_counts = []
    original_rank = profiling.rank_value_counts
    monkeypatch.setattr(profiling, "rank_value_counts", rank_spy)
    df = spark.range(200_000).selectExpr(
        "CASE id WHEN 0 THEN -1e12 WHEN 199999 THEN 1e30 ELSE id END AS fare",
        "id % 2 AS flag",
    )
    assert_rows(
        profiling.profile_numeric(df).select("variable", "p25", "p50", "p75", "hist"),
        [
            ("fare", 49_999.75, 99_999.5, 149_999.25, [199_999, 0, 0, 0, 1]),
            ("flag", 0.0, 0.5, 1.0, [100_000, 0, 0, 0, 100_000]),
        ],
    )
    assert ranked_row_counts[0] < 10_000


def test_profiles_handle_special_column_names_and_degenerate_columns(spark):
    schema = {
        "fee (U.S.)": "double",
        "a`b": "bigint",
        "none": "double",
        "it's": "string",
    }
    df = create_df(
        spark, [(-1.7e308, 5, None, " "), (1.7e308, 5, None, None)], **schema
    )
    assert_rows(
        profiling.profile_numeric(df).select("variable", "p0", "p100", "hist"),
        [
            ("fee (U.S.)", -1.7e308, 1.7e308, [1, 0, 0, 0, 1]),
            ("a`b", 5.0, 5.0, [2, 0, 0, 0, 0]),
            ("none", None, None, None),
        ],
    )
    assert_rows(profiling.profile_text(df), [("it's", 1, 0.5, 1, 1, 0, 1, 1)])
    assert_rows(
        profiling.null_counts(df),
        [("none", 2, 1), ("it's", 1, 2), ("fee (U.S.)", 0, 3), ("a`b", 0, 4)],
    )


@pytest.mark.parametrize("job", ["table_overview"])
def test_table_overview(outcome):
    type_labels = {"bigint": "integer", "double": "double", "string": "text"}
    expected = [
        (table, name, position, type_labels[dtype], count_rows(outcome.data_dir, table))
        for table, schema in (("rides_raw", RAW_RIDES), ("drivers_raw", RAW_DRIVERS))
        for position, (name, dtype) in enumerate(schema.items(), 1)
    ]
    assert_rows(outcome.table.drop("first_values"), expected)


def test_first_values_are_ordered_by_all_columns_with_nulls_last(spark):
    df = create_df(
        spark, [(None, "a"), (2, None), (2, "b"), (1, "z")], k="bigint", v="string"
    )
    overview = profiling.table_overview(df, n=3).select("variable", "first_values")
    assert_rows(overview, [("k", "1, 2, 2"), ("v", "z, b, NA")])


def assert_within_rank_error(estimate, values):
    assert estimate.n == len(values)
    if not len(values):
        assert estimate.value is None
        return
    left, right = (
        np.searchsorted(values, estimate.value, side) for side in ("left", "right")
    )
    target_rank = len(values) * estimate.percent / 100
    tolerance = 0.001 * len(values) + 1
    assert left < right
    assert left + 1 - tolerance <= target_rank <= right + tolerance
    assert estimate.value == {0: values[0], 100: values[-1]}.get(
        estimate.percent, estimate.value
    )


@pytest.mark.parametrize("job", ["approx_numeric_profile"])
def test_approximate_percentiles(outcome):
    percentiles = outcome.rows()
    assert len(percentiles) == 70
    for estimate in percentiles:
        values = read_finite_values(
            outcome.data_dir, estimate.table_name, estimate.variable
        )
        assert_within_rank_error(estimate, values)


def test_approximate_percentiles_stay_within_rank_error_across_sorted_partitions(spark):
    for row in profiling.approx_percentiles(
        spark.range(1_000_000, numPartitions=50)
    ).collect():
        assert_within_rank_error(row, np.arange(1_000_000))


@pytest.mark.parametrize("job", ["approx_active_drivers"])
def test_active_drivers(outcome):
    exact = run_sql(
        outcome.data_dir,
        """SELECT city, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS n_rides,
               count(DISTINCT driver_id) AS n_drivers
           FROM rides_staged, (VALUES ('day'), ('month'), ('year')) AS grains(grain)
           WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY ALL""",
    )
    result = outcome.table
    assert_same_table(result.drop("approx_drivers"), exact.drop("n_drivers"))
    joined = result.to_pandas().merge(exact.to_pandas())
    assert np.all(
        abs(joined.approx_drivers - joined.n_drivers)
        <= np.maximum(0.05 * joined.n_drivers, 2)
    )


def test_sketches_stay_small_and_deduplicate_drivers_across_days(spark):
    rides = spark.range(600_000).selectExpr(
        "'Miami' AS city",
        "date'2024-03-01' + int(id DIV 200000) AS date",
        "id % 250000 driver_id",
    )
    sketches = active_drivers.build_daily_sketches(rides)
    assert sketches.selectExpr("max(length(drivers))").first()[0] < 20_000
    month_row = (
        active_drivers.estimate_active_drivers(sketches)
        .where("grain = 'month'")
        .first()
    )
    assert month_row.approx_drivers == pytest.approx(250_000, rel=0.03)


@pytest.mark.parametrize("job", ["scatter_sample"])
def test_scatter_sample(outcome):
    eligible = run_sql(
        outcome.data_dir,
        """SELECT * FROM (SELECT ride_id, city, distance_km, duration_min, fare FROM rides_staged)
           WHERE COLUMNS(*) IS NOT NULL""",
    ).to_pandas()
    result = outcome.table.to_pandas()
    assert result.ride_id.is_unique and len(pd.merge(result, eligible)) == len(result)
    for city, rides in eligible.groupby("city"):
        sample = result[result.city == city]
        assert len(sample) == min(200, len(rides))
        assert np.allclose(sample.weight, len(rides) / len(sample))
        for column in ("fare", "ride_id"):
            population, sampled = (
                np.sort(pdf[column].astype(float)) for pdf in (rides, sample)
            )
            cdfs = [
                np.searchsorted(v, population, "right") / len(v)
                for v in (population, sampled)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2


def test_sample_depends_on_seed_but_not_row_order(spark, small_sample_dir):
    rides = read_table(spark, small_sample_dir, "rides_staged")
    sample = fares.scatter_sample(rides, seed=3)
    assert_same_table(
        sample, fares.scatter_sample(rides.orderBy("fare").repartition(5), seed=3)
    )
    assert not sample.subtract(fares.scatter_sample(rides, seed=4)).isEmpty()
