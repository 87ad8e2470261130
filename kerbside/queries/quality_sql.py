"""DuckDB SQL equivalents of the entry points in `quality`."""

from kerbside.queries._shared_sql import (
    DATE_PATTERN,
    NEWEST_FIRST,
    PARSED_DATE,
    REGION,
    discount,
    finite_or_null,
    to_millionths,
    rounded,
)
from kerbside.schemas import RAW_DRIVERS, RAW_RIDES

_RAW_COLUMNS = [
    (table, column, dtype)
    for table, schema in (("rides_raw", RAW_RIDES), ("drivers_raw", RAW_DRIVERS))
    for column, dtype in schema.items()
]


def _build_column_stats_sql(
    dtypes: list[str], aggregates: str, value: str = "{}"
) -> str:
    """Build SQL returning one row of `aggregates` over `x` per raw column of the given types."""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS variable, {aggregates}
            FROM (SELECT {value.replace("{}", column)} AS x FROM {table})"""
        for table, column, dtype in _RAW_COLUMNS
        if dtype in dtypes
    )


_COUNTS = "count(*) AS n_rows, count(*) - count(x) AS n_missing"
_SIX_FIGURES = """min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS maximum"""

COLUMN_SUMMARY_SQL = f"""
    {_build_column_stats_sql(["bigint"], f"'integer' AS kind, {_COUNTS}, {_SIX_FIGURES}", "{}::DOUBLE")}
    UNION ALL {_build_column_stats_sql(["double"], f"'double', {_COUNTS}, {_SIX_FIGURES}", finite_or_null("{}"))}
    UNION ALL {_build_column_stats_sql(["string"], f"'text', {_COUNTS}, NULL, NULL, NULL, NULL, NULL, NULL")}"""

PROFILE_TEXT_SQL = _build_column_stats_sql(
    ["string"],
    r"""count(*) - count(x) AS n_missing, count(x) / nullif(count(*), 0) AS complete_rate,
    min(length(x))::INT AS min_length, max(length(x))::INT AS max_length,
    count(*) FILTER (x = '') AS n_empty,
    count(*) FILTER (regexp_full_match(x, '[ \t\r\n]+')) AS n_whitespace,
    count(DISTINCT x) AS n_unique""",
)

_MISSING = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS variable, {ordinal} AS place,
        count(*) FILTER ({column} IS NULL {f"OR isnan({column})" if dtype == "double" else ""}) AS n_na
        FROM {table}""" for ordinal, (table, column, dtype) in enumerate(_RAW_COLUMNS)
)

NULL_COUNTS_SQL = f"""
    SELECT table_name, variable, n_na,
        CASE variable WHEN 'promo_code' THEN 0
            WHEN 'date' THEN (SELECT count(*) - count({PARSED_DATE}) FROM rides_raw)
            ELSE n_na END AS n_na_cleaned,
        row_number() OVER (PARTITION BY table_name ORDER BY n_na DESC, place)::INT AS position
    FROM ({_MISSING})"""

UNPARSED_DATES_SQL = f"""
    SELECT date AS date_text,
        CASE WHEN regexp_full_match(date, {DATE_PATTERN}) THEN 'impossible_date'
            ELSE 'wrong_layout' END AS reason,
        count(*) AS n_rides
    FROM rides_raw WHERE date IS NOT NULL AND {PARSED_DATE} IS NULL GROUP BY ALL"""

IMPOSSIBLE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS variable, count(*) AS n_checked,
        count(*) FILTER ({column} < {lower}) AS n_below, count(*) FILTER ({column} > {upper}) AS n_above
        FROM {table} WHERE isfinite({column})"""
    for table, column, lower, upper in [
        ("rides_raw", "distance_km", 0, "NULL"),
        ("rides_raw", "duration_min", 0, "NULL"),
        ("rides_raw", "fare", 0, "NULL"),
        ("rides_raw", "rating", 1, 5),
        ("drivers_raw", "age", 16, 100),
        ("drivers_raw", "experience_years", 0, finite_or_null("age")),
        ("drivers_raw", "average_rating", 1, 5),
    ]
)

KEY_CHECK_REPORT_SQL = """
    SELECT (SELECT count(*) FROM rides_raw) AS n_rides,
        (SELECT count(*) FROM drivers_raw) AS n_drivers,
        EXISTS (SELECT 1 FROM rides_raw GROUP BY ride_id HAVING count(*) > 1) AS ride_id_repeated,
        EXISTS (SELECT 1 FROM drivers_raw GROUP BY driver_id HAVING count(*) > 1)
            AS driver_id_repeated,
        (SELECT count(*) FROM (SELECT driver_id FROM rides_raw
            EXCEPT SELECT driver_id FROM drivers_raw)) AS n_unknown_ids,
        (SELECT count(*) FROM (SELECT driver_id FROM drivers_raw
            EXCEPT SELECT driver_id FROM rides_raw)) AS n_idle_ids,
        count(*) AS n_joined, count(*) - count(name) AS n_unmatched
    FROM rides_raw r LEFT JOIN drivers_raw d ON r.driver_id IS NOT DISTINCT FROM d.driver_id"""

HAS_DUPLICATE_KEYS_SQL = f"""
    SELECT unnest(['rides_raw', 'drivers_raw']) AS table_name,
        unnest([ride_id_repeated, driver_id_repeated]) AS has_duplicates
    FROM ({KEY_CHECK_REPORT_SQL})"""

UNMATCHED_COUNT_SQL = f"SELECT n_unmatched FROM ({KEY_CHECK_REPORT_SQL})"

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, sum(copies)::BIGINT AS n_rows,
            count(*) AS n_versions
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
        GROUP BY {key} HAVING sum(copies) > 1 OR {key} IS NULL"""
    for table, key in [("rides_raw", "ride_id"), ("drivers_raw", "driver_id")]
)

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS variable, count(*) AS n_rows
        FROM {table} WHERE {column} IS NULL HAVING count(*) > 0"""
    for table, columns in [
        ("rides_staged", ["ride_id", "driver_id", "city", "promo_code", "date"]),
        ("drivers_staged", ["driver_id", "name"]),
    ]
    for column in columns
)

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, {key}::VARCHAR AS key_value, count(*) AS n_rows,
            count(DISTINCT ride_id) AS n_rides
        FROM ride_feed ANTI JOIN {dimension} USING ({key})
        WHERE {key} IS NOT NULL GROUP BY {key}"""
    for key, dimension in [
        ("driver_id", "(SELECT * FROM drivers_staged WHERE name IS NOT NULL)"),
        ("city", "rides_staged"),
        ("promo_code", "rides_staged"),
        ("date", "rides_staged"),
    ]
)

UNKNOWN_DRIVER_IDS_SQL = """
    SELECT r.driver_id, count(*) AS n_rides
    FROM rides_raw r ANTI JOIN drivers_raw d ON r.driver_id IS NOT DISTINCT FROM d.driver_id
    GROUP BY ALL"""

IDLE_DRIVER_IDS_SQL = (
    "SELECT driver_id FROM drivers_raw EXCEPT SELECT driver_id FROM rides_raw"
)

HEAVY_DRIVER_IDS_SQL = """
    SELECT driver_id, count(*) AS approx_rides, sum(count(*)) OVER ()::BIGINT AS total_rides
    FROM rides_raw WHERE driver_id IS NOT NULL GROUP BY driver_id
    QUALIFY approx_rides * 200 > total_rides"""

DISTINCT_RIDES_SQL = """
    SELECT *, count(ride_id) OVER (PARTITION BY ride_id) > 1 AS conflicting
    FROM (SELECT *, count(*) AS n_copies FROM rides_raw GROUP BY ALL)"""

RIDE_OUTLIERS_SQL = """
    WITH long AS (
        SELECT ride_id, city, variable, value
        FROM rides_staged UNPIVOT (value FOR variable IN (distance_km, duration_min, fare))),
    sorted AS (
        SELECT city, variable, list(value::DECIMAL(24,6) ORDER BY value) AS v, count(*) - 1 AS top
        FROM long GROUP BY ALL),
    quartiles AS (
        SELECT city, variable,
            0.25 * (v[top // 4 + 1] * (4 - top % 4)::INT
                + v[(top + 3) // 4 + 1] * (top % 4)::INT) AS low,
            0.25 * (v[3 * top // 4 + 1] * (4 - 3 * top % 4)::INT
                + v[(3 * top + 3) // 4 + 1] * (3 * top % 4)::INT) AS high
        FROM sorted)
    SELECT ride_id, l.variable, l.city, value, low::DOUBLE AS q1, high::DOUBLE AS q3,
        CASE WHEN value < low THEN 'low' ELSE 'high' END AS side
    FROM long l JOIN quartiles q ON l.variable = q.variable AND l.city IS NOT DISTINCT FROM q.city
    WHERE low - value > 3 * (high - low) OR value - high > 3 * (high - low)"""

STANDARDIZE_CITIES_SQL = f"""
    SELECT *, {REGION} AS region FROM (
        SELECT ride_id, r.city AS raw_city,
            CASE WHEN spelling IS NULL THEN r.city ELSE a.city END AS city,
            spelling IS NOT NULL AS mapped
        FROM rides_staged r LEFT JOIN city_aliases a ON r.city = spelling)"""

_FARE = to_millionths("fare")
_RATE = to_millionths("discount_percent")
_AT_LISTED_RATE = rounded(f"{_FARE} * {_RATE}", f"1000000 * (1000000 - {_RATE})", 30, 2)

RESTATE_DISCOUNTS_SQL = f"""
    SELECT promo_code, coalesce(listed, false) AS listed, count(*) AS n_rides,
        sum({discount(18)}) AS builtin_discount,
        sum(CASE WHEN listed IS NULL THEN {discount(18)}
            WHEN promo_type = 'PERCENTAGE' THEN
                CASE WHEN discount_percent >= 0 AND discount_percent < 1 THEN {_AT_LISTED_RATE} END
            WHEN promo_type = 'FIXED' THEN round(discount_fixed_amount, 2)
            ELSE 0 END) AS restated_discount
    FROM rides_staged LEFT JOIN (SELECT *, true AS listed FROM promo_terms) USING (promo_code)
    WHERE promo_code IS NOT NULL GROUP BY 1, 2"""

RECONCILE_MEASURES_SQL = f"""
    SELECT promo_code, count(*) AS n_rides,
        sum(CASE promo_code WHEN 'DISCOUNT10' THEN fare::DOUBLE / 9
            WHEN 'SAVE20' THEN fare::DOUBLE / 4 WHEN 'WELCOME5' THEN 5 ELSE 0 END)
            AS discount_unrounded,
        sum({discount(18)}) AS discount_rounded,
        count(*) FILTER ({to_millionths("fare")}
            % CASE promo_code WHEN 'DISCOUNT10' THEN 90000 WHEN 'SAVE20' THEN 40000 END <> 0)
            AS n_discount_differs,
        count(*) - count(distance_km) AS n_long_ride_differs
    FROM rides_staged GROUP BY promo_code"""

DELIVERY_DRIFT_SQL = f"""
    WITH sides AS (
        SELECT true AS is_old, city, distance_km, duration_min, fare, rating FROM rides_staged
        UNION ALL (
            SELECT false, city, distance_km, duration_min, fare, rating
            FROM ride_feed ANTI JOIN rides_staged USING (ride_id) WHERE ride_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY ride_id {NEWEST_FIRST}) = 1)),
    gaps AS (
        SELECT *, abs(
            count(x) FILTER (is_old) OVER up_to / nullif(count(x) FILTER (is_old) OVER whole, 0)
            - count(x) FILTER (NOT is_old) OVER up_to
                / nullif(count(x) FILTER (NOT is_old) OVER whole, 0)) AS gap
        FROM sides
            UNPIVOT INCLUDE NULLS (x FOR variable IN (distance_km, duration_min, fare, rating))
        WINDOW whole AS (PARTITION BY city, variable), up_to AS (whole ORDER BY x))
    SELECT city, variable, count(x) FILTER (is_old) AS n_old, count(x) FILTER (NOT is_old) AS n_new,
        avg((x IS NULL)::INT) FILTER (is_old) AS missing_old,
        avg((x IS NULL)::INT) FILTER (NOT is_old) AS missing_new, max(gap) AS max_gap
    FROM gaps GROUP BY city, variable"""
