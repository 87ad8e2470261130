"""Boundary-case tests for reports, using small inputs and hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from kerbside.functions.measures import long_ride
from kerbside.queries import dashboards, quality, statistics
from tests.comparison import assert_rows
from tests.datasets import (
    exact,
    create_df,
    make_staged_driver,
    make_staged_ride,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run an entry point on staged rides, given as field overrides, and any other input tables."""

    def run_job(job, rides=(), **tables):
        rows = [
            make_staged_ride(n, **overrides) for n, overrides in enumerate(rides, 1)
        ]
        inputs = {
            "rides_staged": rows,
            "drivers_staged": [make_staged_driver(1)],
            **tables,
        }
        return job(spark, write_tables(tmp_path, inputs))

    return run_job


def driver(driver_id, city="Miami", years=2, rating=4):
    return driver_id, "Ana Diaz", exact(30), city, exact(years), exact(rating), "Active"


def test_long_ride_is_null_for_non_finite_distance(spark):
    distances = create_df(
        spark, zip([40.0, 40.1, math.nan, math.inf, None]), km="double"
    )
    flags = [row[0] for row in distances.select(long_ride("km")).collect()]
    assert flags == [False, True, None, None, None]


def test_fare_on_iqr_bound_is_not_an_outlier(run):
    # The quartiles are 10 and 12, so the outlier bounds are 4 and 18.
    fares = ["3.999999", 4, 10, 11, 11, 11, 12, 18, "18.000001"]
    result = run(quality.ride_outliers, [{"fare": fare} for fare in fares])
    expected = [(1, "fare", 10.0, 12.0, "low"), (9, "fare", 10.0, 12.0, "high")]
    assert_rows(result.select("ride_id", "variable", "q1", "q3", "side"), expected)


def test_spearman_uses_average_rank_for_ties(run):
    # The ranks are (1, 2.5, 2.5, 4) and (1, 2, 3.5, 3.5).
    rides = [{"km": km, "fare": fare} for km, fare in [(1, 5), (2, 6), (2, 9), (50, 9)]]
    result = run(statistics.measure_correlations, rides).filter("spearman IS NOT NULL")
    assert_rows(result.drop("pearson"), [("distance_km", "fare", 4, 3.75 / 4.5)])


def test_restated_discount_is_null_for_rate_of_one_and_rounds_half_up(run):
    terms = [
        ("FREE", "PERCENTAGE", exact(1), None),
        ("HALF", "PERCENTAGE", exact(0.5), None),
        ("SAVE20", "FIXED", None, exact("1.005")),
    ]
    rides = [
        {"code": code, "fare": 18}
        for code in ("FREE", "HALF", "SAVE20", "DISCOUNT10", None)
    ]
    assert_rows(
        run(quality.restate_discounts, rides, promo_terms=terms),
        [
            ("FREE", True, 1, 0, None),
            ("HALF", True, 1, 0, 18),
            ("SAVE20", True, 1, Decimal("4.50"), Decimal("1.01")),
            ("DISCOUNT10", False, 1, 2, 2),
        ],
    )


def test_reconciliation_flags_only_fractional_cents_and_null_distance(run):
    rides = [
        {"code": "SAVE20", "fare": fare, "km": km}
        for fare, km in [("10.02", 40), (8, None)]
    ]
    expected = [("SAVE20", 2, 4.505, Decimal("4.51"), 1, 1)]
    assert_rows(run(quality.reconcile_measures, rides), expected)


def test_city_aliases_are_not_applied_transitively(run):
    aliases = [("NYC", "N.Y."), ("N.Y.", "New York"), ("?", None)]
    rides = [{"city": city} for city in ("NYC", "N.Y.", "?", "nyc", None)]
    assert_rows(
        run(quality.standardize_cities, rides, city_aliases=aliases),
        [
            (1, "NYC", "N.Y.", True, None),
            (2, "N.Y.", "New York", True, "East Coast"),
            (3, "?", None, True, None),
            (4, "nyc", "nyc", False, None),
            (5, None, None, False, None),
        ],
    )


def test_revenue_trend_fills_missing_days_and_resets_running_total_monthly(run):
    rides = [
        {"day": date(2024, 2, 23), "fare": 70},
        {"day": date(2024, 3, 1), "fare": 14},
    ]
    result = run(dashboards.daily_revenue_trend, rides).drop("ride_city")
    assert result.count() == 8
    assert_rows(
        result.filter("day(date) IN (24, 29, 1)"),
        [
            (date(2024, 2, 24), 0, 0, 35.0, 70, None),
            (date(2024, 2, 29), 0, 0, 10.0, 70, None),
            (date(2024, 3, 1), 1, 14, 2.0, 14, 70),
        ],
    )


def test_weekly_demand_does_not_split_week_at_year_boundary(run):
    days = [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 1), date(2025, 1, 5)]
    assert_rows(
        run(dashboards.weekly_demand_matrix, [{"day": day} for day in days]),
        [
            ("Miami", date(2024, 12, 23), 52, 0, 0, 0, 0, 0, 0, 1, 1, 1.0),
            ("Miami", date(2024, 12, 30), 1, 1, 0, 1, 0, 0, 0, 1, 3, 1 / 3),
        ],
    )


def test_promo_comparison_uses_pre_discount_fare_and_city_baseline(run):
    rides = [
        {"fare": 30, "rating": 3},
        {"code": "SAVE20"},
        {"code": "SAVE20", "fare": None},
    ]
    assert_rows(
        run(
            dashboards.promo_vs_baseline, [*rides, {"code": "WELCOME5", "city": "Waco"}]
        ),
        [
            ("Miami", "SAVE20", 2, 2 / 3, 25.0, 30.0, 4.0, 3.0),
            ("Waco", "WELCOME5", 1, 1.0, 25.0, None, 4.0, None),
        ],
    )


def test_dashboard_extract_distinguishes_null_status_from_rollup_total(run):
    drivers = [make_staged_driver(1), make_staged_driver(2, status=None)]
    rides = [{}, {"city": "Waco"}, {"driver_id": 2, "rating": 1}]
    result = run(dashboards.dashboard_extract, rides, drivers_staged=drivers)
    assert_rows(
        result.filter("rolled_up >= 14").drop("ride_city", "month_start", "promo_type"),
        [
            (14, "Active", 2, 1, 40, 4.0),
            (14, None, 1, 1, 20, 1.0),
            (15, None, 3, 2, 60, 3.0),
        ],
    )


def test_null_home_city_never_matches_ride_city(run):
    rides = [{}, {}, {}, {"city": "Waco", "fare": None}, {"driver_id": 2}]
    assert_rows(
        run(
            dashboards.home_city_flows,
            rides,
            drivers_staged=[driver(1), driver(2, None)],
        ),
        [
            ("Miami", "Miami", True, 3, 1, 60, 0.75),
            ("Waco", "Miami", False, 1, 1, None, 0.25),
            ("Miami", None, False, 1, 1, 20, 1.0),
        ],
    )


def test_segments_weight_drivers_equally_and_include_drivers_without_rides(run):
    years = [0, "4.999999", 1, 2, "-0.5"]
    drivers = [
        driver(n, years=experience, rating=n) for n, experience in enumerate(years, 1)
    ]
    rides = [{"rating": 5}] * 3 + [{"driver_id": 2, "rating": 1}]
    assert_rows(
        run(dashboards.driver_segment_summary, rides, drivers_staged=drivers),
        [
            ("Active", 0, 4, 2, 4, 0.5, 2.5, 3.0),
            ("Active", -5, 1, 1, 0, 0.0, 5.0, None),
        ],
    )


def test_unparsed_dates_are_classified_as_wrong_format_or_invalid_date(run):
    raw_dates = [
        "2/29/2024",
        "2/29/2023",
        "2/29/2023",
        "2024-02-29",
        " 1/5/2024",
        "",
        None,
    ]
    rides = [
        (1, 1, "Miami", raw_date, 1.0, 1.0, 1.0, 1.0, None) for raw_date in raw_dates
    ]
    wrong_format = [(raw_date, "wrong_layout", 1) for raw_date in raw_dates[3:6]]
    result = run(quality.unparsed_dates, rides_raw=rides)
    assert_rows(result, [(raw_dates[1], "impossible_date", 2), *wrong_format])


def test_range_bounds_are_inclusive(run):
    rides = [
        (1, 1, "", "", 0.0, -1.0, math.nan, rating, None) for rating in (1.0, 5.0, 5.1)
    ]
    age_experience_pairs = [(16.0, 16.0), (15.0, 16.0), (None, 99.0)]
    drivers = [(1, "", age, "", years, 0.9, "") for age, years in age_experience_pairs]
    assert_rows(
        run(quality.impossible_values, rides_raw=rides, drivers_raw=drivers).drop(
            "table_name"
        ),
        [
            ("distance_km", 3, 0, 0),
            ("duration_min", 3, 3, 0),
            ("fare", 0, 0, 0),
            ("rating", 3, 0, 1),
            ("age", 2, 1, 0),
            ("experience_years", 3, 0, 1),
            ("average_rating", 3, 3, 0),
        ],
    )
