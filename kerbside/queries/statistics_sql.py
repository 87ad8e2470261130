"""DuckDB SQL equivalents of the entry points in `statistics` that can be expressed in SQL."""

from itertools import combinations

FARE_DISTANCE_DENSITY_SQL = """
    SELECT 2 * floor(floor(distance_km)::BIGINT / 2)::BIGINT AS distance_from,
        5 * floor(floor(fare)::BIGINT / 5)::BIGINT AS fare_from, count(*) AS n_rides
    FROM rides_staged WHERE distance_km IS NOT NULL AND fare IS NOT NULL GROUP BY ALL"""

MEASURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
            CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS pearson,
            CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS spearman
        FROM (SELECT {a} AS a, {b} AS b,
                (rank() OVER (ORDER BY {a}) + count(*) OVER (ORDER BY {a})) / 2 AS rank_a,
                (rank() OVER (ORDER BY {b}) + count(*) OVER (ORDER BY {b})) / 2 AS rank_b
              FROM rides_staged WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    for a, b in combinations(["distance_km", "duration_min", "fare", "rating"], 2)
)

CITY_TARIFF_FIT_SQL = """
    WITH moments AS (
        SELECT city, count(*) AS n, avg(km) AS mean_km, avg(mins) AS mean_mins, avg(usd) mean_usd,
            stddev_pop(km) AS sd_km, stddev_pop(mins) AS sd_mins, stddev_pop(usd) AS sd_usd,
            corr(km, mins) AS r, corr(km, usd) AS r_km, corr(mins, usd) AS r_mins,
            min(km) < max(km) AND min(mins) < max(mins) AND min(usd) < max(usd) AS varies
        FROM (SELECT city, distance_km::DOUBLE AS km, duration_min::DOUBLE AS mins,
                  fare::DOUBLE AS usd
              FROM rides_staged WHERE promo_code = 'NO_PROMO')
        WHERE COLUMNS(*) IS NOT NULL GROUP BY city),
    standardised AS (
        SELECT *, CASE WHEN n >= 30 AND varies AND r * r <= 0.9999 THEN 1 - r * r END AS free,
            (r_km - r * r_mins) / free AS beta_km, (r_mins - r * r_km) / free AS beta_mins,
            beta_km * sd_usd / sd_km AS per_km, beta_mins * sd_usd / sd_mins AS per_min
        FROM moments)
    SELECT city, n, mean_usd - per_km * mean_km - per_min * mean_mins AS base_fare, per_km, per_min,
        beta_km * r_km + beta_mins * r_mins AS r_squared
    FROM standardised"""
