"""End-to-end tests from CSV to every report, using eight rides and hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from kerbside.operators import profiling
from kerbside.operators.columns import clean_names, parse_date
from kerbside.operators.regression import with_fitted_values
from kerbside.plans import charts, dashboards, quality, summaries, warehouse
from kerbside.plans.end_to_end import load_files
from kerbside.plans.enrichment import enrich_rides
from kerbside.sources.deliveries import read_drivers_csv, read_rides_csv
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore
from tests.comparison import assert_rows, to_sorted_rows
from tests.datasets import write_csv_files


def about(*values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return write_csv_files(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def raw(spark, folders):
    tables = read_rides_csv(spark, folders[0]), read_drivers_csv(spark, folders[1])
    return [materialize(clean_names(table)) for table in tables]


@pytest.fixture(scope="module")
def enriched(raw):
    return enrich_rides(*raw)


@pytest.fixture(scope="module")
def star(spark, folders, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    load_files(spark, *folders, root)
    return TableStore(spark, root)


def test_numeric_profile_of_fares(raw):
    fare_profile = profiling.profile_numeric(raw[0].select("fare")).first()
    assert fare_profile[1:-1] == about(
        0, 1, 44.2525, 35.412125, 10.02, 16.5, 32, 67.5, 100
    )
    assert fare_profile.hist == [4, 1, 1, 0, 2]


def test_key_checks(raw):
    assert_rows(quality.key_check_report(*raw), [(8, 5, False, False, 0, 1, 8, 0)])
    assert_rows(quality.find_idle_driver_ids(*raw), [(105,)])
    assert_rows(
        profiling.null_counts(raw[0]).filter("n_na > 0"), [("promo_code", 2, 1)]
    )


def test_parse_date_accepts_custom_format(raw):
    day_first_df = parse_date(raw[0], "date", "d/M/yyyy").filter("ride_id IN (1, 5)")
    assert_rows(day_first_df.selectExpr("string(date)"), [("2024-01-11",), (None,)])


def test_city_summary(enriched):
    cities = summaries.city_summary(enriched).orderBy("position").collect()
    expected_order = [
        "Miami",
        "Austin",
        "Chicago",
        "Los Angeles",
        "New York",
        "San Francisco",
    ]
    assert [city.ride_city for city in cities] == expected_order
    assert cities[0][1:-1] == about(
        3, 100 / 3, 130 / 3, 158 / 3, 4, 130 / 3, 1.188889, 1 / 3
    )


def test_promo_summary_sorts_missing_code_last_on_ties(enriched):
    summary_df = summaries.promo_summary(enriched).select(
        "position", "promo_code", "total_discount"
    )
    assert_rows(
        summary_df,
        [
            (1, "DISCOUNT10", 118 / 9),
            (2, "SAVE20", 12.505),
            (3, "NO_PROMO", 0.0),
            (4, "OTHER15", 0.0),
            (5, "WELCOME5", 5.0),
        ],
    )


def test_top_drivers_distinguishes_drivers_with_same_name(raw):
    top_drivers = summaries.top_drivers_by_fare(summaries.driver_summary(*raw))
    assert_rows(
        top_drivers.select("position", "driver_id", "avg_fare"),
        [(1, 104, 62.0), (2, 103, 50.01), (3, 102, 36.0), (4, 101, 29.0)],
    )


def test_outer_histogram_bins_are_centred_on_min_and_max(enriched):
    assert_rows(
        charts.ride_histograms(enriched, ["distance_km"], bins=4).drop("variable"),
        [
            (0, -2.5, 12.5, 4),
            (1, 12.5, 27.5, 0),
            (2, 27.5, 42.5, 2),
            (3, 42.5, 57.5, 2),
        ],
    )


def test_histogram_with_one_bin_or_one_value_returns_single_bin(enriched):
    assert_rows(
        charts.ride_histograms(enriched, ["fare"], bins=1),
        [("fare", 0, 10.02, 100.0, 8)],
    )
    one_ride = enriched.filter("ride_id = 1")
    assert_rows(
        charts.ride_histograms(one_ride, ["fare"]), [("fare", 0, 18.0, 18.0, 1)]
    )


def test_trend_lines(raw, enriched):
    distance_fit, duration_fit = to_sorted_rows(charts.fare_trend_lines(enriched))
    assert distance_fit[1:] == about(8, 1.702058, -0.235052, 5, 50)
    assert duration_fit[1:] == about(8, 1.007088, 6.738474, 9, 90)
    assert_rows(
        charts.rating_experience_fit(summaries.driver_summary(*raw)),
        [
            ("Active", 2, -0.125, 4.75, 2.0, 8.0),
            ("Inactive", 2, -0.025, 3.525, 1.0, 11.0),
        ],
    )


def test_fitted_value_matches_ungrouped_trend_line(enriched):
    point = (
        with_fitted_values(enriched, "distance_km", "fare")
        .filter("ride_id = 1")
        .first()
    )
    assert point.fitted == pytest.approx(1.702058 * 10 - 0.235052, abs=1e-5)


def test_star_table_row_counts(star):
    row_counts = {
        row.table_name: row.n_rows for row in warehouse.count_table_rows(star).collect()
    }
    assert row_counts == {
        "dim_drivers": 5,
        "dim_city": 6,
        "dim_promo": 5,
        "dim_date": 7,
        "fact_rides": 8,
        "rejected_rides": 0,
        "rejected_drivers": 0,
    }


def test_view_measures_and_calendar_attributes(star):
    result_df = dashboards.query_view(
        star,
        """SELECT concat_ws(' ', array(
               string(ride_id), string(speed_kmh), string(revenue_per_min), string(long_ride),
               string(discount_amount), weekday_name, string(week_number), string(is_weekend)))
           FROM v_rides_analytics""",
    )
    assert [line for (line,) in to_sorted_rows(result_df)] == [
        "1 30.00 0.9000 false 2.00 Fri 44 false",
        "2 40.00 0.6667 false 10.00 Sat 44 true",
        "3 80.20 2.0000 true 5.00 Sun 44 true",
        "4 20.00 0.8000 false 0.00 Mon 45 false",
        "5 46.67 1.1133 false 2.51 Mon 1 false",
        "6 30.00 1.0000 true 0.00 Sun 53 true",
        "7 30.00 1.0000 false 0.00 Thu 9 false",
        "8 60.00 2.0000 true 11.11 Fri 44 false",
    ]


def test_query_parameters_prevent_sql_injection(star):
    sql = "SELECT state, country, region FROM v_rides_analytics WHERE ride_city = :city"
    austin_df = dashboards.query_view(star, sql, {"city": "Austin"})
    assert_rows(austin_df, [(None, "United States", None)])
    assert_rows(dashboards.query_view(star, sql, {"city": "x' OR 'a' = 'a"}), [])


def test_view_metrics_support_custom_grouping_and_filters(star):
    view = dashboards.query_view(star, "SELECT * FROM v_rides_analytics")
    metrics = dashboards.aggregate_view_metrics(
        view, ["state"], "driver_name = 'Ana Diaz' AND fare > 20"
    )
    assert_rows(
        metrics.select("state", "n_rides", "total_fare", "total_discount", "avg_speed"),
        [("Florida", 2, 140, Decimal("21.11"), 50.0), (None, 1, 24, 0, 30.0)],
    )
