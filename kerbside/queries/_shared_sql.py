"""DuckDB SQL fragments shared by the reference queries.

The SQL is deliberately unoptimized: it performs the joins, sorts and rankings that the Spark code
avoids. DuckDB divides decimals as doubles, so exact quotients use integer arithmetic.
"""

RIDE_COLUMNS = "ride_id, driver_id, city, date, distance_km, duration_min, fare, rating, promo_code"
DRIVER_COLUMNS = (
    "driver_id, name, age, city, experience_years, average_rating, active_status"
)

NEWEST_FIRST = "ORDER BY sent_at DESC NULLS LAST, arrival_id DESC"
DATE_PATTERN = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"

PARSED_DATE = f"""CASE WHEN regexp_full_match(date, {DATE_PATTERN}) AND date NOT LIKE '%/0000'
    THEN try_strptime(date, '%m/%d/%Y')::DATE END"""

STATE = """CASE WHEN city IN ('Los Angeles', 'San Francisco') THEN 'California'
    WHEN city = 'Chicago' THEN 'Illinois' WHEN city = 'New York' THEN 'New York'
    WHEN city = 'Miami' THEN 'Florida' END"""
REGION = """CASE WHEN city IN ('Los Angeles', 'San Francisco') THEN 'West Coast'
    WHEN city = 'Chicago' THEN 'Midwest' WHEN city IN ('New York', 'Miami') THEN 'East Coast' END"""
PROMO_TYPE = """CASE WHEN promo_code IN ('DISCOUNT10', 'SAVE20') THEN 'PERCENTAGE'
    WHEN promo_code = 'WELCOME5' THEN 'FIXED' ELSE 'NONE' END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def cell(expr: str) -> str:
    """Return SQL that trims spaces and tabs, then converts empty strings and `NA` to null."""
    return f"nullif(nullif(trim({expr}, ' ' || chr(9)), ''), 'NA')"


def to_millionths(expr: str) -> str:
    """Return SQL that scales a decimal to an integer number of millionths."""
    return f"({expr}::DECIMAL(30,6) * 1000000)::HUGEINT"


def rounded(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero. Overflow yields null."""
    n = f"({numerator})"
    d = f"nullif({denominator}, 0)"
    unscaled_value = f"sign({n}) * sign({d}) * ((2 * {10**scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    scale_factor = f"0.{'0' * (scale - 1)}1"
    return f"TRY_CAST(({unscaled_value})::DECIMAL(30,0) * {scale_factor} AS DECIMAL({precision},{scale}))"


def discount(precision: int) -> str:
    """Return SQL for a staged ride's discount, rounded to the nearest cent."""
    return f"""CASE promo_code
        WHEN 'DISCOUNT10' THEN {rounded(to_millionths("fare"), "9000000", precision, 2)}
        WHEN 'SAVE20' THEN {rounded(to_millionths("fare"), "4000000", precision, 2)}
        WHEN 'WELCOME5' THEN 5 ELSE 0 END::DECIMAL({precision},2)"""


FACT_COLUMNS = f"""
    ride_id, driver_id, city, promo_code, date, distance_km, duration_min, fare, rating,
    {rounded("60 * " + to_millionths("distance_km"), to_millionths("duration_min"), 10, 2)} AS speed_kmh,
    {rounded(to_millionths("fare"), to_millionths("duration_min"), 10, 4)} AS revenue_per_min,
    coalesce(distance_km > 40, false) AS long_ride, {discount(10)} AS discount_amount"""

LOADABLE = """ride_id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL
    AND promo_code IS NOT NULL
    AND driver_id IN (SELECT driver_id FROM drivers_staged WHERE name IS NOT NULL)"""

# Defines the CTEs `fact` and `accepted` (fact rows joined to their driver attributes).
ACCEPTED_RIDES = f"""
    fact AS (SELECT {FACT_COLUMNS} FROM rides_staged WHERE {LOADABLE}),
    accepted AS (
        SELECT fact.*, fact.city AS ride_city, date_trunc('month', date)::DATE AS month_start,
            name AS driver_name, age AS driver_age, d.city AS driver_city, experience_years,
            average_rating AS driver_avg_rating, active_status
        FROM fact JOIN drivers_staged d USING (driver_id))"""

# Defines the CTE `cleaned`: the cleaned raw rides with their derived measures.
CLEANED_RIDES = f"""
    cleaned AS (
        SELECT *,
            {finite_or_null("60 * distance_km / nullif(duration_min, 0)")} AS speed_kmh,
            {finite_or_null("fare / nullif(duration_min, 0)")} AS revenue_per_min,
            distance_km > 40 AS long_ride,
            CASE promo_code WHEN 'DISCOUNT10' THEN fare / 9 WHEN 'SAVE20' THEN fare / 4
                WHEN 'WELCOME5' THEN 5 ELSE 0 END AS discount_amount
        FROM (
            SELECT ride_id, driver_id, city, {PARSED_DATE} AS date,
                {finite_or_null("distance_km")} AS distance_km, {finite_or_null("duration_min")} AS duration_min,
                {finite_or_null("fare")} AS fare, {finite_or_null("rating")} AS rating,
                coalesce(promo_code, 'NO_PROMO') AS promo_code
            FROM rides_raw))"""
