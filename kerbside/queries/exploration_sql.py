"""DuckDB SQL equivalents of the entry points in `exploration`."""

from collections.abc import Callable

from kerbside.queries._shared_sql import CLEANED_RIDES, finite_or_null


def _agg_propagate_nulls(aggregate: str, value: str) -> str:
    return f"CASE WHEN count({value}) = count(*) THEN {aggregate}({value}) END"


def _agg_skip_nulls(aggregate: str, value: str) -> str:
    return f"{aggregate}({value})"


def _build_city_summary_sql(agg: Callable[[str, str], str]) -> str:
    return f"""
        SELECT ride_city, count(*) AS n_rides, {agg("avg", "distance_km")} AS avg_distance,
            {agg("avg", "duration_min")} AS avg_duration, {agg("avg", "fare")} AS avg_fare,
            {agg("avg", "rating")} AS avg_rating, {agg("avg", "speed_kmh")} AS avg_speed,
            {agg("avg", "revenue_per_min")} AS avg_rev_per_min,
            {agg("avg", "long_ride::INT")} AS long_ride_share,
            row_number() OVER (ORDER BY count(*) DESC, ride_city NULLS LAST) AS position
        FROM enriched GROUP BY ride_city"""


def _build_promo_summary_sql(agg: Callable[[str, str], str]) -> str:
    return f"""
        SELECT promo_code, count(*) AS n_rides, {agg("avg", "distance_km")} AS avg_distance,
            {agg("avg", "fare")} AS avg_fare, {agg("avg", "rating")} AS avg_rating,
            {agg("fsum", "discount_amount")} AS total_discount,
            row_number() OVER (ORDER BY count(*) DESC, promo_code = 'NO_PROMO', promo_code)
                AS position
        FROM enriched GROUP BY promo_code"""


def _build_unpivot_sql(table: str, keep: str, metrics: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS metric, {name}::DOUBLE AS value FROM {table}"
        for name in metrics.split()
    )


def _build_histogram_sql(source_sql: str, bins: int) -> str:
    """Build histogram SQL over a query that returns `variable` and `x` columns."""
    return f"""
        WITH found AS (SELECT * FROM ({source_sql}) WHERE x IS NOT NULL),
        axes AS (
            SELECT variable, min(x) AS lo, (max(x) - min(x)) / {bins - 1} AS w
            FROM found GROUP BY variable),
        counts AS (
            SELECT variable,
                CASE WHEN w = 0 THEN 0 ELSE ceil((x - lo) / w - 0.5 - 1e-8) END::INT AS bin,
                count(*) AS n
            FROM found JOIN axes USING (variable) GROUP BY ALL)
        SELECT variable, bin, lo + (bin - 0.5) * w AS bin_lower, lo + (bin + 0.5) * w AS bin_upper,
            coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(CASE WHEN w = 0 THEN 1 ELSE {bins} END))::INT AS bin FROM axes)
        LEFT JOIN counts USING (variable, bin)"""


_DRIVER = (
    "driver_id, name, age, driver_city, experience_years, average_rating, active_status"
)

_TABLES = f"""
    WITH {CLEANED_RIDES},
    enriched AS (
        SELECT ride_id, r.driver_id, r.city AS ride_city, date, distance_km, duration_min, fare,
            rating, promo_code, name, {finite_or_null("age")} AS age, d.city AS driver_city,
            {finite_or_null("experience_years")} AS experience_years,
            {finite_or_null("average_rating")} AS average_rating, active_status,
            speed_kmh, revenue_per_min, long_ride, discount_amount,
            strftime(date, '%a') AS weekday, weekofyear(date)::INT AS week_number
        FROM cleaned r LEFT JOIN drivers_raw d ON r.driver_id IS NOT DISTINCT FROM d.driver_id),
    by_city AS ({_build_city_summary_sql(_agg_propagate_nulls)}),
    by_promo AS ({_build_promo_summary_sql(_agg_propagate_nulls)}),
    by_driver AS (
        SELECT {_DRIVER}, count(*) AS n_rides, {_agg_propagate_nulls("avg", "fare")} AS avg_fare,
            {_agg_propagate_nulls("avg", "rating")} AS avg_rating_rides,
            {_agg_propagate_nulls("avg", "distance_km")} AS avg_distance
        FROM enriched GROUP BY {_DRIVER}),
    top_drivers AS (
        SELECT row_number() OVER (ORDER BY round(avg_fare, 9) DESC NULLS LAST, {_DRIVER})
            AS position, *
        FROM by_driver QUALIFY position <= 10),
    fare_points AS (
        SELECT variable, ride_id, x, fare AS y
        FROM enriched UNPIVOT (x FOR variable IN (distance_km, duration_min))
        WHERE fare IS NOT NULL),
    rating_points AS (
        SELECT driver_id, active_status, experience_years AS x, avg_rating_rides AS y
        FROM by_driver WHERE x IS NOT NULL AND y IS NOT NULL)"""

_LINE = """count(x) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    min(x) AS x_min, max(x) AS x_max"""

_ON_LINE = """CASE WHEN min(x) OVER line < max(x) OVER line
    THEN regr_intercept(y, x) OVER line + regr_slope(y, x) OVER line * x END"""

RIDES_WITH_DRIVERS_SQL = """
    SELECT r.* RENAME (city AS ride_city), d.* EXCLUDE (driver_id) RENAME (city AS driver_city)
    FROM rides_raw r LEFT JOIN drivers_raw d ON r.driver_id IS NOT DISTINCT FROM d.driver_id"""

ENRICH_RIDES_SQL = f"{_TABLES} SELECT * FROM enriched"

RIDES_BY_CITY_SQL = f"{_TABLES} SELECT ride_city, n_rides, position FROM by_city"

CITY_SUMMARY_SQL = f"{_TABLES} SELECT * FROM by_city"

CITY_SUMMARY_KNOWN_VALUES_SQL = f"{_TABLES} {_build_city_summary_sql(_agg_skip_nulls)}"

PROMO_SUMMARY_SQL = f"{_TABLES} SELECT * FROM by_promo"

PROMO_SUMMARY_KNOWN_VALUES_SQL = (
    f"{_TABLES} {_build_promo_summary_sql(_agg_skip_nulls)}"
)

WEEKDAY_SUMMARY_SQL = f"""{_TABLES}
    SELECT weekday, count(*) AS n_rides, avg(distance_km) AS avg_distance, avg(fare) AS avg_fare,
        avg(rating) AS avg_rating, avg(speed_kmh) AS avg_speed,
        coalesce(dayofweek(date) + 1, 8)::INT AS position
    FROM enriched GROUP BY ALL"""

DRIVER_SUMMARY_SQL = f"{_TABLES} SELECT * FROM by_driver"

TOP_DRIVERS_BY_FARE_SQL = f"{_TABLES} SELECT * FROM top_drivers"

_CITY_CHARTS = "avg_fare avg_rating avg_speed avg_rev_per_min long_ride_share"
_PROMO_CHARTS = "n_rides avg_fare avg_rating total_discount"

CITY_RANKINGS_SQL = f"""{_TABLES}
    SELECT metric, ride_city, value, row_number() OVER (
        PARTITION BY metric ORDER BY round(value, 9) NULLS LAST, ride_city NULLS LAST) AS position
    FROM ({_build_unpivot_sql("by_city", "ride_city", _CITY_CHARTS)})"""

PROMO_RANKINGS_SQL = f"""{_TABLES}
    SELECT metric, promo_code, value, row_number() OVER (
        PARTITION BY metric ORDER BY round(value, 9) NULLS LAST, promo_code = 'NO_PROMO', promo_code
    ) AS position
    FROM ({_build_unpivot_sql("by_promo", "promo_code", _PROMO_CHARTS)})"""

_CITY_FIGURES = f"n_rides avg_distance avg_duration {_CITY_CHARTS}"
_DRIVER_FIGURES = "n_rides avg_fare avg_rating_rides avg_distance"

EDA_REPORT_SQL = _TABLES + " UNION ALL ".join(
    _build_unpivot_sql(
        table, f"'{report}' AS report, position, {label}::VARCHAR AS label", metrics
    )
    for report, table, label, metrics in [
        ("city_summary", "by_city", "ride_city", _CITY_FIGURES),
        ("promo_summary", "by_promo", "promo_code", f"avg_distance {_PROMO_CHARTS}"),
        ("top_drivers_by_fare", "top_drivers", "driver_id", _DRIVER_FIGURES),
    ]
)

RATING_COUNTS_SQL = (
    f"{_TABLES} SELECT rating, count(*) AS n_rides FROM enriched GROUP BY rating"
)

_RIDE_VALUES = """SELECT variable, x
    FROM enriched UNPIVOT (x FOR variable IN (distance_km, duration_min, fare))"""

RIDE_HISTOGRAMS_SQL = (
    f"{_TABLES} SELECT * FROM ({_build_histogram_sql(_RIDE_VALUES, 30)})"
)

RIDES_PER_DRIVER_HISTOGRAM_SQL = f"""{_TABLES}
    SELECT bin, bin_lower, bin_upper, n AS n_drivers
    FROM ({_build_histogram_sql("SELECT 'n_rides' AS variable, n_rides::DOUBLE AS x FROM by_driver", 15)})"""

FARE_TREND_LINES_SQL = f"""{_TABLES}
    SELECT variable, {_LINE}
    FROM (VALUES ('distance_km'), ('duration_min')) AS charts(variable)
    LEFT JOIN fare_points USING (variable) GROUP BY variable"""

FARE_TREND_POINTS_SQL = f"""{_TABLES}
    SELECT variable, ride_id, x, y AS fare, {_ON_LINE} AS fitted_fare
    FROM fare_points WINDOW line AS (PARTITION BY variable)"""

RATING_EXPERIENCE_FIT_SQL = f"""{_TABLES}
    SELECT active_status, {_LINE} FROM rating_points GROUP BY active_status"""

RATING_EXPERIENCE_POINTS_SQL = f"""{_TABLES}
    SELECT driver_id, active_status, x AS experience_years, y AS avg_rating_rides,
        {_ON_LINE} AS fitted_rating
    FROM rating_points WINDOW line AS (PARTITION BY active_status)"""
