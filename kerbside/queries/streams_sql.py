"""DuckDB SQL equivalents of the entry points in `streams`, once all input is processed."""

from kerbside.queries._shared_sql import (
    CLEANED_RIDES,
    FACT_COLUMNS,
    LOADABLE,
    NEWEST_FIRST,
    RIDE_COLUMNS,
    discount,
)

_NEWEST_OF_EACH_RIDE = (
    f"QUALIFY row_number() OVER (PARTITION BY ride_id {NEWEST_FIRST}) = 1"
)

STREAM_CLEAN_RIDES_SQL = f"WITH {CLEANED_RIDES} SELECT * FROM cleaned"

STREAM_DEDUP_RIDES_SQL = f"SELECT DISTINCT sent_at, {RIDE_COLUMNS} FROM ride_feed"

STREAM_LOAD_FACT_SQL = f"""
    SELECT {FACT_COLUMNS}, sent_at FROM ride_feed WHERE {LOADABLE} {_NEWEST_OF_EACH_RIDE}"""

STREAM_DAILY_REVENUE_SQL = f"""
    SELECT date, city, count(*) AS n_rides, sum(fare) AS total_fare,
        sum({discount(18)}) AS total_discount
    FROM (SELECT * FROM ride_feed
          WHERE ride_id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL
          {_NEWEST_OF_EACH_RIDE})
    GROUP BY date, city"""

STREAM_DRIVER_TOTALS_SQL = f"""
    WITH counted AS (
        SELECT * FROM ride_feed WHERE ride_id IS NOT NULL AND driver_id IS NOT NULL
        {_NEWEST_OF_EACH_RIDE}),
    records AS (
        SELECT * FROM (SELECT * FROM driver_feed WHERE name IS NOT NULL
                       UNION ALL BY NAME SELECT * FROM drivers_staged)
        QUALIFY row_number() OVER (PARTITION BY driver_id {NEWEST_FIRST}) = 1)
    SELECT driver_id, name, active_status, count(*) AS n_rides, sum(fare) AS total_fare,
        avg(rating) AS avg_rating
    FROM counted LEFT JOIN records USING (driver_id) GROUP BY ALL"""

STREAM_FEED_HEALTH_SQL = """
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_arrivals,
        count(*) FILTER (ride_id IS NULL OR driver_id IS NULL OR city IS NULL OR date IS NULL
            OR promo_code IS NULL) AS n_missing_key,
        count(driver_id) FILTER (NOT listed) AS n_unknown_driver,
        count(*) FILTER (distance_km IS NULL OR duration_min IS NULL OR fare IS NULL
            OR rating IS NULL) AS n_missing_measure,
        count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay_seconds
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay,
              driver_id IN (SELECT driver_id FROM drivers_staged) AS listed
          FROM ride_feed)
    GROUP BY hour_start"""
