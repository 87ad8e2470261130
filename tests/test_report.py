"""Test the stored EDA report and the query plans for its summaries."""

from __future__ import annotations

import re

import pytest

from kerbside.plans import charts, summaries
from kerbside.plans.enrichment import enrich_rides, build_weighted_rides
from kerbside.queries import exploration, exploration_sql, quality_sql
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table
from tests.comparison import assert_rows, assert_same_table, get_physical_plan, run_sql

CHART_TABLES = """rides_by_city city_summary promo_summary driver_summary top_drivers_by_fare
    city_rankings promo_rankings rating_counts ride_histograms rides_per_driver_histogram
    fare_trend_lines fare_trend_points rating_experience_fit rating_experience_points""".split()
CHECK_TABLES = ["profile_text", "null_counts", "key_check_report"]


@pytest.fixture(scope="module")
def report(spark, empty_dir, awkward_dir, tmp_path_factory):
    """Build the report from the edge-case dataset, overwriting an earlier report."""
    root = str(tmp_path_factory.mktemp("report"))
    for data_dir in (empty_dir, awkward_dir):
        exploration.eda_report(spark, data_dir, root)
    return TableStore(spark, root)


def test_report_contains_all_profile_summary_and_chart_tables(report):
    profile_tables = ["profile_numeric", "table_overview"]
    assert report.names() == sorted(CHART_TABLES + CHECK_TABLES + profile_tables)


@pytest.mark.parametrize("name", CHART_TABLES + CHECK_TABLES)
def test_stored_table_matches_reference_sql(report, awkward_dir, name):
    sql = getattr(
        exploration_sql if name in CHART_TABLES else quality_sql, f"{name.upper()}_SQL"
    )
    assert_same_table(report.read(name), run_sql(awkward_dir, sql))


@pytest.mark.parametrize("summary", [summaries.city_summary, summaries.promo_summary])
def test_weighted_rides_produce_same_summary_as_joined_rides(
    spark, awkward_dir, summary
):
    raw_dfs = [
        read_table(spark, awkward_dir, name) for name in ("rides_raw", "drivers_raw")
    ]
    assert_same_table(
        summary(build_weighted_rides(*raw_dfs)), summary(enrich_rides(*raw_dfs))
    )


@pytest.mark.parametrize("skip_nulls", [False, True])
@pytest.mark.parametrize("folder", ["awkward_dir", "small_sample_dir"])
def test_preaggregation_preserves_summary_and_chart_results(
    request, spark, folder, skip_nulls
):
    data_dir = request.getfixturevalue(folder)
    raw_dfs = [
        read_table(spark, data_dir, name) for name in ("rides_raw", "drivers_raw")
    ]
    rides_df = enrich_rides(*raw_dfs)
    preaggregated_df = summaries.preaggregate_rides(build_weighted_rides(*raw_dfs))
    for aggregate in (summaries.city_measures, summaries.promo_measures):
        assert_same_table(
            aggregate(preaggregated_df, skip_nulls), aggregate(rides_df, skip_nulls)
        )
    assert_same_table(
        charts.rating_counts(preaggregated_df), charts.rating_counts(rides_df)
    )
    histograms = charts.ride_histograms(
        rides_df, extremes=preaggregated_df.selectExpr("inline(extremes)")
    )
    assert_same_table(histograms, charts.ride_histograms(rides_df))


def test_counts_ten_billion_row_join_without_materializing_it(spark, awkward_dir):
    template_df = read_table(spark, awkward_dir, "rides_raw").filter(
        "driver_id = 1 AND city = 'Miami'"
    )
    rides_df = (
        template_df.limit(1).selectExpr("*", "explode(sequence(1, 100000))").drop("col")
    )
    drivers_df = spark.range(100_000).selectExpr("1L AS driver_id")
    assert_rows(
        summaries.rides_by_city(build_weighted_rides(rides_df, drivers_df)),
        [("Miami", 10**10, 1)],
    )


def test_summary_prunes_unused_columns(spark, small_sample_dir):
    plan = get_physical_plan(exploration.rating_counts(spark, small_sample_dir))
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "driver_id:bigint",
        "driver_id:bigint,rating:double",
    ]


def test_top_drivers_query_avoids_global_sort(spark, small_sample_dir):
    plan = get_physical_plan(exploration.top_drivers_by_fare(spark, small_sample_dir))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "rangepartitioning" not in plan
