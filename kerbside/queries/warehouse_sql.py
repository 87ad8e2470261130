"""DuckDB SQL equivalents of the entry points in `warehouse`."""

from kerbside.queries._shared_sql import (
    ACCEPTED_RIDES,
    DRIVER_COLUMNS,
    FACT_COLUMNS,
    LOADABLE,
    NEWEST_FIRST,
    PROMO_TYPE,
    REGION,
    STATE,
    discount,
    to_millionths,
)

# Rounding makes a quotient overflow from half a unit in the last place below its type's
# first out-of-range value.
_MINUTES = f"nullif(abs({to_millionths('duration_min')}), 0)"
_SPEED_OVERFLOW = (
    f"12000 * abs({to_millionths('distance_km')}) >= 19999999999 * {_MINUTES}"
)
_REVENUE_PER_MIN_OVERFLOW = (
    f"20000 * abs({to_millionths('fare')}) >= 19999999999 * {_MINUTES}"
)
_DISCOUNT_OVERFLOW = f"abs({discount(18)}) >= 100000000"

_LATEST_NAMED_DRIVERS = f"""
    SELECT {DRIVER_COLUMNS} FROM driver_feed WHERE driver_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_id {NEWEST_FIRST}) = 1"""

_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS n_violations FROM {table} WHERE {violation_condition}"
    for rule, table, violation_condition in [
        ("driver_name_required", "drivers_staged", "name IS NULL"),
        ("city_required", "rides_staged", "city IS NULL"),
        ("promo_code_required", "rides_staged", "promo_code IS NULL"),
        ("date_required", "rides_staged", "date IS NULL"),
        (
            "driver_exists",
            "rides_staged ANTI JOIN drivers_staged USING (driver_id)",
            "true",
        ),
        ("speed_kmh_fits", "rides_staged", _SPEED_OVERFLOW),
        ("revenue_per_min_fits", "rides_staged", _REVENUE_PER_MIN_OVERFLOW),
        ("discount_amount_fits", "rides_staged", _DISCOUNT_OVERFLOW),
    ]
)

STAR_LOAD_GATE_SQL = f"""
    SELECT *, sum(n_violations) OVER () = 0 AS load_allowed FROM ({_RULE_COUNTS})"""

DIM_DRIVERS_SQL = "SELECT * FROM drivers_staged WHERE name IS NOT NULL"

DIM_CITY_SQL = f"""
    SELECT city, {STATE} AS state, 'United States' AS country, {REGION} AS region
    FROM rides_staged GROUP BY city HAVING count(city) > 0"""

DIM_PROMO_SQL = f"""
    SELECT promo_code, {PROMO_TYPE} AS promo_type,
        coalesce(rate, 0)::DECIMAL(18,6) AS discount_percent,
        coalesce(amount, 0)::DECIMAL(18,6) AS discount_fixed_amount
    FROM (SELECT promo_code FROM rides_staged GROUP BY promo_code HAVING count(promo_code) > 0)
    LEFT JOIN (VALUES ('DISCOUNT10', 0.10, 0), ('SAVE20', 0.20, 0), ('WELCOME5', 0, 5))
        AS standing(promo_code, rate, amount) USING (promo_code)"""

DIM_DATE_SQL = """
    SELECT date, day(date)::SMALLINT AS day, month(date)::SMALLINT AS month,
        strftime(date, '%b') AS month_name, year(date)::INT AS year,
        quarter(date)::SMALLINT AS quarter, weekofyear(date)::SMALLINT AS week_number,
        strftime(date, '%a') AS weekday_name, isodow(date) > 5 AS is_weekend
    FROM rides_staged GROUP BY date HAVING count(date) > 0"""

FACT_RIDES_SQL = f"SELECT {FACT_COLUMNS} FROM rides_staged WHERE {LOADABLE}"

REJECTED_RIDES_SQL = """
    SELECT ride_id, r.driver_id, r.city, date, fare, promo_code, concat_ws(',',
        CASE WHEN r.city IS NULL THEN 'null_city' END,
        CASE WHEN promo_code IS NULL THEN 'null_promo_code' END,
        CASE WHEN date IS NULL THEN 'null_date' END,
        CASE WHEN d.driver_id IS NULL THEN 'unknown_driver'
            WHEN name IS NULL THEN 'nameless_driver' END) AS reasons
    FROM rides_staged r LEFT JOIN drivers_staged d ON r.driver_id = d.driver_id
    WHERE reasons <> ''"""

OVERSIZED_MEASURES_SQL = f"""
    SELECT ride_id, distance_km, duration_min, fare, promo_code, concat_ws(',',
        CASE WHEN {_SPEED_OVERFLOW} THEN 'speed_kmh' END,
        CASE WHEN {_REVENUE_PER_MIN_OVERFLOW} THEN 'revenue_per_min' END,
        CASE WHEN {_DISCOUNT_OVERFLOW} THEN 'discount_amount' END) AS "measures"
    FROM rides_staged WHERE {LOADABLE} AND "measures" <> ''"""

BUILD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, {total}::DECIMAL(38,6) AS total_fare
        FROM ({query})"""
    for table, query, total in [
        ("dim_drivers", DIM_DRIVERS_SQL, "NULL"),
        ("rejected_drivers", "SELECT * FROM drivers_staged WHERE name IS NULL", "NULL"),
        ("dim_city", DIM_CITY_SQL, "NULL"),
        ("dim_promo", DIM_PROMO_SQL, "NULL"),
        ("dim_date", DIM_DATE_SQL, "NULL"),
        ("fact_rides", FACT_RIDES_SQL, "sum(fare)"),
        ("rejected_rides", REJECTED_RIDES_SQL, "sum(fare)"),
    ]
)

PUBLISH_RIDES_ANALYTICS_SQL = f"""
    WITH {ACCEPTED_RIDES}
    SELECT ride_id, driver_id, driver_name, driver_age, driver_city, experience_years,
        driver_avg_rating, active_status, place.* RENAME (city AS ride_city), promotion.*,
        calendar.*, distance_km, duration_min, fare, rating AS ride_rating, speed_kmh,
        revenue_per_min, long_ride, discount_amount
    FROM accepted
    JOIN ({DIM_CITY_SQL}) place USING (city)
    JOIN ({DIM_PROMO_SQL}) promotion USING (promo_code)
    JOIN ({DIM_DATE_SQL}) calendar USING (date)"""


def _build_merged_fact_sql(load_condition: str) -> str:
    return f"""
        SELECT {FACT_COLUMNS},
            CASE WHEN sent_at IS NULL THEN 'kept'
                WHEN bool_or(sent_at IS NULL) OVER (PARTITION BY ride_id) THEN 'updated'
                ELSE 'inserted' END AS origin
        FROM (SELECT * FROM ride_feed UNION ALL BY NAME SELECT * FROM rides_staged)
        WHERE {load_condition}
        QUALIFY row_number() OVER (PARTITION BY ride_id {NEWEST_FIRST}) = 1"""


MERGE_RIDE_FEED_SQL = _build_merged_fact_sql(LOADABLE)

REPLAY_REJECTED_ARRIVALS_SQL = _build_merged_fact_sql(f"""({LOADABLE}) OR (
        COLUMNS(['sent_at', 'ride_id', 'city', 'date', 'promo_code']) IS NOT NULL
        AND driver_id IN (SELECT driver_id FROM driver_feed WHERE name IS NOT NULL))""")

UPSERT_DRIVERS_SQL = f"""
    WITH initial AS ({DIM_DRIVERS_SQL}),
    arrived AS ({_LATEST_NAMED_DRIVERS}),
    changed AS (SELECT * FROM arrived EXCEPT SELECT * FROM initial)
    SELECT *, 'unchanged' AS outcome FROM initial ANTI JOIN changed USING (driver_id)
    UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN initial USING (driver_id)
    UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN initial USING (driver_id)"""

READMIT_REJECTED_RIDES_SQL = f"""
    SELECT ride_id, driver_id, name AS driver_name, reasons AS reason, r.city, date, fare,
        {discount(18)} AS discount_amount
    FROM ({REJECTED_RIDES_SQL}) r JOIN ({_LATEST_NAMED_DRIVERS}) USING (driver_id)
    WHERE reasons IN ('unknown_driver', 'nameless_driver')"""

REFRESH_DAILY_REVENUE_SQL = f"""
    WITH versions AS (
        SELECT *, sent_at IS NULL AS counted_before,
            row_number() OVER (PARTITION BY ride_id {NEWEST_FIRST}) = 1 AS counted_after
        FROM (SELECT * FROM ride_feed UNION ALL BY NAME SELECT * FROM rides_staged)
        WHERE ride_id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL)
    SELECT date, city, count(*) FILTER (counted_before) AS n_rides_before,
        count(*) FILTER (counted_after) AS n_rides_after,
        coalesce(sum(fare) FILTER (counted_before), 0) AS fare_before,
        coalesce(sum(fare) FILTER (counted_after), 0) AS fare_after
    FROM versions GROUP BY date, city
    HAVING n_rides_before <> n_rides_after OR fare_before <> fare_after"""

LIVE_ANALYTICS_VIEW_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, r.city AS ride_city, active_status, count(*) AS n_rides,
            count(DISTINCT driver_id) AS n_drivers, max(date) AS last_date, sum(fare) AS total_fare,
            sum(discount_amount) AS total_discount
        FROM ({fact_sql}) r JOIN ({drivers_sql}) USING (driver_id) GROUP BY r.city, active_status"""
    for stage, fact_sql, drivers_sql in [
        ("published", FACT_RIDES_SQL, DIM_DRIVERS_SQL),
        ("rides_merged", MERGE_RIDE_FEED_SQL, DIM_DRIVERS_SQL),
        ("drivers_updated", MERGE_RIDE_FEED_SQL, UPSERT_DRIVERS_SQL),
    ]
)

DRIVER_HISTORY_SQL = f"""
    WITH records AS (
        SELECT *, row({DRIVER_COLUMNS}) AS record
        FROM (SELECT * FROM driver_feed UNION ALL BY NAME SELECT * FROM drivers_staged)
        WHERE driver_id IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY driver_id, sent_at ORDER BY arrival_id DESC) = 1),
    starts AS (
        SELECT * FROM records QUALIFY record IS DISTINCT FROM
            lag(record) OVER (PARTITION BY driver_id ORDER BY sent_at NULLS FIRST))
    SELECT driver_id, row_number() OVER in_time AS version, sent_at AS valid_from,
        lead(sent_at) OVER in_time AS valid_to,
        name, age, city, experience_years, average_rating, active_status
    FROM starts WINDOW in_time AS (PARTITION BY driver_id ORDER BY sent_at NULLS FIRST)"""
