"""DuckDB SQL equivalents of the entry points in `dashboards`."""

from kerbside.queries._shared_sql import (
    ACCEPTED_RIDES,
    PROMO_TYPE,
    REGION,
    STATE,
    discount,
)

_TABLES = f"""
    WITH {ACCEPTED_RIDES},
    wide AS (
        SELECT *, {REGION} AS region, {STATE} AS state, {PROMO_TYPE} AS promo_type,
            year(date)::INT AS year, isodow(date) > 5 AS is_weekend
        FROM accepted)"""

_METRICS = """count(*) AS n_rides, sum(fare) AS total_fare, sum(discount_amount) AS total_discount,
    avg(rating) AS avg_rating, avg(distance_km) AS avg_distance, avg(speed_kmh) AS avg_speed"""

_ROLLUP_METRICS = "count(*) AS n_rides, count(DISTINCT driver_id) AS n_drivers, sum(fare) AS total_fare"

REVENUE_BY_REGION_MONTH_SQL = f"""{_TABLES}
    SELECT region, year, month(date)::SMALLINT AS month, {_METRICS} FROM wide GROUP BY ALL"""

PROMOTIONS_BY_TYPE_SQL = f"""{_TABLES}
    SELECT promo_type, {_METRICS}, count(*) / sum(count(*)) OVER () AS ride_share
    FROM wide GROUP BY promo_type"""

RIDE_CHARACTERISTICS_SQL = f"""{_TABLES}
    SELECT is_weekend, long_ride, {_METRICS} FROM wide GROUP BY ALL"""

DRIVER_PERFORMANCE_SQL = f"""{_TABLES}
    SELECT driver_id, driver_name, active_status, driver_avg_rating,
        count(DISTINCT date) AS active_days, {_METRICS}
    FROM wide GROUP BY ALL"""

ADHOC_VIEW_QUERIES_SQL = f"""{_TABLES}
    SELECT region, year, quarter(date)::SMALLINT AS quarter, is_weekend, count(*) AS n_rides,
        count(DISTINCT driver_id) AS n_drivers, sum(discount_amount) AS total_discount,
        avg(rating) AS avg_rating
    FROM wide WHERE promo_type <> 'NONE' GROUP BY ALL"""

REVENUE_GEOGRAPHY_ROLLUP_SQL = f"""{_TABLES}
    SELECT 'city' AS level, region, state, city, {_ROLLUP_METRICS} FROM wide GROUP BY ALL
    UNION ALL SELECT 'state', region, state, NULL, {_ROLLUP_METRICS} FROM wide GROUP BY region, state
    UNION ALL SELECT 'region', region, NULL, NULL, {_ROLLUP_METRICS} FROM wide GROUP BY region
    UNION ALL SELECT 'total', NULL, NULL, NULL, {_ROLLUP_METRICS} FROM wide"""

DASHBOARD_EXTRACT_SQL = f"""{_TABLES}
    SELECT grouping(ride_city, month_start, promo_type, active_status)::INT AS rolled_up,
        ride_city, month_start, promo_type, active_status, {_ROLLUP_METRICS}, avg(rating) AS avg_rating
    FROM wide GROUP BY CUBE (ride_city, month_start, promo_type, active_status)
    HAVING count(*) > 0"""

TOP_DRIVERS_PER_CITY_MONTH_SQL = f"""{_TABLES}
    SELECT ride_city, month_start, row_number() OVER (
            PARTITION BY ride_city, month_start ORDER BY coalesce(sum(fare), 0) DESC, driver_id
        )::INT AS position,
        driver_id, driver_name, count(*) AS n_rides, coalesce(sum(fare), 0) AS total_fare
    FROM wide GROUP BY ride_city, month_start, driver_id, driver_name
    QUALIFY position <= 10"""

REVENUE_CONCENTRATION_SQL = f"""{_TABLES}
    SELECT driver_id, row_number() OVER ranking AS position, total_fare,
        sum(total_fare) OVER ranking AS running_fare,
        running_fare::DOUBLE / nullif(sum(total_fare) OVER (), 0)::DOUBLE AS running_share
    FROM (SELECT driver_id, coalesce(sum(fare), 0) AS total_fare FROM wide GROUP BY driver_id)
    WINDOW ranking AS (ORDER BY total_fare DESC, driver_id)"""

HOME_CITY_FLOWS_SQL = f"""{_TABLES}
    SELECT ride_city, driver_city, ride_city IS NOT DISTINCT FROM driver_city AS at_home,
        {_ROLLUP_METRICS}, count(*) / sum(count(*)) OVER (PARTITION BY driver_city) AS ride_share
    FROM wide GROUP BY ride_city, driver_city"""

DRIVER_SEGMENT_SUMMARY_SQL = f"""{_TABLES}
    SELECT active_status, 5 * floor(floor(experience_years)::BIGINT / 5)::BIGINT AS experience_from,
        count(*) AS n_drivers, count(*) FILTER (rides = 0) AS n_idle, sum(rides)::BIGINT AS n_rides,
        median(rides)::DOUBLE AS median_rides, avg(average_rating) AS avg_listed_rating,
        avg(earned) AS avg_ride_rating
    FROM (SELECT d.*, count(ride_id) AS rides, avg(rating) AS earned
          FROM drivers_staged d LEFT JOIN fact USING (driver_id)
          WHERE name IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""

DAILY_REVENUE_TREND_SQL = f"""{_TABLES},
    calendar AS (
        SELECT ride_city, first_day + unnest(range(last_day - first_day + 1))::INT AS date
        FROM (SELECT ride_city, min(date) first_day, max(date) last_day FROM wide GROUP BY ALL)),
    daily AS (
        SELECT ride_city, date, count(ride_id) AS n_rides, coalesce(sum(fare), 0) AS total_fare
        FROM calendar LEFT JOIN wide USING (ride_city, date) GROUP BY ALL)
    SELECT *,
        avg(total_fare) OVER (PARTITION BY ride_city ORDER BY date ROWS 6 PRECEDING)
            AS revenue_7d_mean,
        sum(total_fare) OVER (PARTITION BY ride_city, year(date), month(date) ORDER BY date)
            AS month_to_date,
        lag(total_fare, 7) OVER (PARTITION BY ride_city ORDER BY date) AS fare_week_before
    FROM daily"""

_WEEKDAYS = ", ".join(
    f"count(*) FILTER (strftime(date, '%a') = '{day}') AS n_{day.lower()}"
    for day in "Mon Tue Wed Thu Fri Sat Sun".split()
)

WEEKLY_DEMAND_MATRIX_SQL = f"""{_TABLES}
    SELECT ride_city, date_trunc('week', date)::DATE AS week_start,
        weekofyear(date)::SMALLINT AS week_number, {_WEEKDAYS}, count(*) AS n_rides,
        avg(is_weekend::INT) AS weekend_share
    FROM wide GROUP BY ALL"""

PROMO_VS_BASELINE_SQL = f"""{_TABLES},
    baseline AS (
        SELECT ride_city, count(*) AS city_rides,
            avg(fare) FILTER (promo_code = 'NO_PROMO') AS base_avg_fare,
            avg(rating) FILTER (promo_code = 'NO_PROMO') AS base_avg_rating
        FROM wide GROUP BY ride_city)
    SELECT ride_city, promo_code, count(*) AS n_rides, count(*) / max(city_rides) AS code_share,
        avg(fare::DECIMAL(24,6) + {discount(18)}) AS avg_gross_fare, base_avg_fare,
        avg(rating) AS avg_rating, base_avg_rating
    FROM wide JOIN baseline USING (ride_city) WHERE promo_code <> 'NO_PROMO' GROUP BY ALL"""

DRIVER_RETENTION_SQL = f"""
    WITH {ACCEPTED_RIDES},
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT driver_id, min(month_start) AS cohort_month FROM accepted GROUP BY driver_id))
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
        cohort_size, count(DISTINCT driver_id) AS n_working, n_working / cohort_size AS retention,
        count(*) AS n_rides, sum(fare) AS total_fare
    FROM accepted JOIN cohorts USING (driver_id) GROUP BY cohort_month, months_since, cohort_size"""
