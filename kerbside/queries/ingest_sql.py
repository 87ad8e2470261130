"""DuckDB SQL equivalents of the entry points in `ingest`."""

from kerbside.queries._shared_sql import PARSED_DATE, cell, discount, finite_or_null

_RIDE_HEADERS = """['Ride_ID', 'Driver_ID', 'City', 'Date', 'Distance_km', 'Duration_min', 'Fare',
    'Rating', 'Promo_Code']"""
_DRIVER_HEADERS = """['Driver_ID', 'Name', 'Age', 'City', 'Experience_Years', 'Average_Rating',
    'Active_Status']"""
_CELL_PATTERN = r"""'[ \t]*("(?:[^"]|"")*"|[^,]*)[ \t]*,'"""
_NUMBER_PATTERN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# CTEs: `lines` (split into `cells`), `headers` and `records` (data rows from readable files).
_FILE_CTES = f"""
    lines AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', {_CELL_PATTERN}, 1),
            lambda c: trim(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END,
                           ' ' || chr(9))) AS cells
        FROM (SELECT 'ride_csv_lines' AS table_name, {_RIDE_HEADERS} AS wanted, *
              FROM ride_csv_lines
              UNION ALL SELECT 'driver_csv_lines', {_DRIVER_HEADERS}, * FROM driver_csv_lines)),
    headers AS (
        SELECT table_name, file_id, wanted, cells AS names,
            list_sort(list_filter(cells, lambda c: list_contains(wanted, c))) = list_sort(wanted)
                AS readable
        FROM lines WHERE line_no = 1),
    records AS (
        SELECT table_name, file_id, line_no, names, cells
        FROM lines JOIN headers USING (table_name, file_id)
        WHERE readable AND line_no > 1 AND trim(line, ' ' || chr(9)) <> '')"""


def _extract_text(header: str) -> str:
    return cell(f"cells[list_position(names, '{header}')]")


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _parse_number(text: str) -> str:
    value = finite_or_null(f"TRY_CAST({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER_PATTERN}) THEN {value} END"


def _staged(source_sql: str, key: str, numeric_cols: list[str]) -> str:
    """Build SQL for the cleaned rows that pass staging validation, with numerics as decimals."""
    decimal_casts = {
        c: f"TRY_CAST(round(TRY_CAST({c}::VARCHAR AS DECIMAL(38,24)), 6) AS DECIMAL(18,6))"
        for c in numeric_cols
    }
    return f"""
        SELECT * EXCLUDE (n_with_key)
            REPLACE ({", ".join(f"{expr} AS {c}" for c, expr in decimal_casts.items())})
        FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS n_with_key FROM ({source_sql}))
        WHERE n_with_key = 1 AND {key} IS NOT NULL AND driver_id IS NOT NULL AND
            {" AND ".join(f"({c} IS NULL OR {expr} IS NOT NULL)" for c, expr in decimal_casts.items())}"""


def _build_rejection_reasons_sql(
    source_sql: str, key: str, numeric_cols: list[str]
) -> str:
    """Build SQL for each cleaned row's staging rejection reasons (empty for valid rows)."""
    required_cols = dict.fromkeys([key, "driver_id"])
    return f"""
        SELECT concat_ws(',',
            {", ".join(f"CASE WHEN {c} IS NULL THEN 'null_{c}' END" for c in required_cols)},
            CASE WHEN {" OR ".join(f"abs({c}) >= 1e12" for c in numeric_cols)}
                THEN 'unfit_value' END,
            CASE WHEN count({key}) OVER (PARTITION BY {key}) > 1 THEN 'repeated_key' END) AS reasons
        FROM ({source_sql})"""


_RIDE_RULES = ("ride_id", ["distance_km", "duration_min", "fare", "rating"])
_DRIVER_RULES = ("driver_id", ["age", "experience_years", "average_rating"])

_PARSED_RIDES = f"""
    SELECT {_parse_integer(_extract_text("Ride_ID"))} AS ride_id, {_parse_integer(_extract_text("Driver_ID"))} AS driver_id,
        {_extract_text("City")} AS city, {_extract_text("Date")} AS date,
        {_parse_number(_extract_text("Distance_km"))} AS distance_km,
        {_parse_number(_extract_text("Duration_min"))} AS duration_min,
        {_parse_number(_extract_text("Fare"))} AS fare, {_parse_number(_extract_text("Rating"))} AS rating,
        {_extract_text("Promo_Code")} AS promo_code
    FROM records WHERE table_name = 'ride_csv_lines'"""

_DELIVERED_RIDES = f"""
    SELECT * REPLACE ({PARSED_DATE} AS date, coalesce(promo_code, 'NO_PROMO') AS promo_code)
    FROM ({_PARSED_RIDES})"""

_DELIVERED_DRIVERS = f"""
    SELECT {_parse_integer(_extract_text("Driver_ID"))} AS driver_id, {_extract_text("Name")} AS name,
        {_parse_number(_extract_text("Age"))} AS age, {_extract_text("City")} AS city,
        {_parse_number(_extract_text("Experience_Years"))} AS experience_years,
        {_parse_number(_extract_text("Average_Rating"))} AS average_rating,
        {_extract_text("Active_Status")} AS active_status
    FROM records WHERE table_name = 'driver_csv_lines'"""

_NORMALIZED_RAW_RIDES = f"""
    SELECT * REPLACE ({PARSED_DATE} AS date) FROM (
        SELECT ride_id, driver_id, {cell("city")} AS city, {cell("date")} AS date,
            {finite_or_null("distance_km")} AS distance_km, {finite_or_null("duration_min")} AS duration_min,
            {finite_or_null("fare")} AS fare, {finite_or_null("rating")} AS rating,
            coalesce({cell("promo_code")}, 'NO_PROMO') AS promo_code
        FROM rides_raw)"""

_NORMALIZED_RAW_DRIVERS = f"""
    SELECT driver_id, {cell("name")} AS name, {finite_or_null("age")} AS age, {cell("city")} AS city,
        {finite_or_null("experience_years")} AS experience_years,
        {finite_or_null("average_rating")} AS average_rating, {cell("active_status")} AS active_status
    FROM drivers_raw"""

RIDE_RECORDS_SQL = f"WITH {_FILE_CTES} {_PARSED_RIDES}"

DRIVER_RECORDS_SQL = f"WITH {_FILE_CTES} {_DELIVERED_DRIVERS}"

CLEAN_RIDES_EXPORT_SQL = f"WITH {_FILE_CTES} {_DELIVERED_RIDES}"

CLEAN_DRIVERS_EXPORT_SQL = DRIVER_RECORDS_SQL

CSV_HEADER_AUDIT_SQL = rf"""
    WITH RECURSIVE {_FILE_CTES},
    header_cells AS (
        SELECT *, unnest(names) AS raw_name, generate_subscripts(names, 1)::INT AS position
        FROM headers),
    snake AS (
        SELECT *, coalesce(nullif(lower(trim(regexp_replace(
            regexp_replace(raw_name, '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'),
            '_')), ''), 'x') AS base
        FROM header_cells),
    numbered AS (
        SELECT *, len(names) AS rounds_left FROM snake
        UNION ALL SELECT * REPLACE (rounds_left - 1 AS rounds_left, concat(base, '_' || nullif(
            count(*) OVER (PARTITION BY table_name, file_id, base ORDER BY position), 1)) AS base)
        FROM numbered WHERE rounds_left > 0)
    SELECT table_name, file_id, position, raw_name, base AS clean_name,
        list_contains(wanted, raw_name) AS declared, readable AS file_readable
    FROM numbered WHERE rounds_left = 0"""

CSV_PARSE_PROBLEMS_SQL = f"""
    WITH {_FILE_CTES},
    bound AS (
        SELECT table_name, file_id, line_no, unnest(names) AS header, unnest(cells) AS cell
        FROM records)
    SELECT * FROM (
        SELECT table_name, file_id, line_no, header,
            CASE WHEN header IN ('Ride_ID', 'Driver_ID') AND {_parse_integer("cell")} IS NULL
                THEN 'not_integer'
            WHEN header IN ('Distance_km', 'Duration_min', 'Fare', 'Rating', 'Age',
                    'Experience_Years', 'Average_Rating') AND {_parse_number("cell")} IS NULL
                THEN 'not_number' END AS problem,
            cell
        FROM bound JOIN headers USING (table_name, file_id)
        WHERE list_contains(wanted, header) AND cell NOT IN ('', 'NA')
        UNION ALL
        SELECT table_name, file_id, line_no, NULL,
            CASE WHEN len(cells) < len(names) THEN 'too_few_cells'
                WHEN len(cells) > len(names) THEN 'too_many_cells' END, NULL
        FROM records)
    WHERE problem IS NOT NULL"""

REFUSED_CSV_FILES_SQL = f"""
    WITH {_FILE_CTES},
    sizes AS (SELECT table_name, file_id, wanted, count(*) AS n_lines FROM lines GROUP BY ALL)
    SELECT table_name, file_id, n_lines,
        coalesce(array_to_string(list_filter(
            sizes.wanted, lambda h: names IS NULL OR NOT list_contains(names, h)), ','), '')
            AS missing_headers,
        coalesce(array_to_string(list_filter(
            sizes.wanted, lambda h: len(list_filter(names, lambda n: n = h)) > 1), ','), '')
            AS repeated_headers
    FROM sizes LEFT JOIN headers USING (table_name, file_id)
    WHERE readable IS NOT TRUE"""

STAGE_RIDES_SQL = _staged(_NORMALIZED_RAW_RIDES, *_RIDE_RULES)

STAGE_DRIVERS_SQL = _staged(_NORMALIZED_RAW_DRIVERS, *_DRIVER_RULES)

STAGING_REFUSALS_SQL = f"""
    SELECT table_name, reasons, count(*) AS n_rows
    FROM (SELECT 'rides_staged' AS table_name, * FROM ({_build_rejection_reasons_sql(_NORMALIZED_RAW_RIDES, *_RIDE_RULES)})
          UNION ALL SELECT 'drivers_staged', * FROM ({_build_rejection_reasons_sql(_NORMALIZED_RAW_DRIVERS, *_DRIVER_RULES)}))
    WHERE reasons <> '' GROUP BY ALL"""

FILES_TO_WAREHOUSE_SQL = f"""
    WITH {_FILE_CTES},
    loaded_rides AS ({_staged(_DELIVERED_RIDES, *_RIDE_RULES)}),
    loaded_drivers AS ({_staged(_DELIVERED_DRIVERS, *_DRIVER_RULES)})
    SELECT city AS ride_city, promo_code, count(*) AS n_rides,
        count(DISTINCT driver_id) AS n_drivers, min(date) AS first_date, max(date) AS last_date,
        sum(fare) AS total_fare, sum({discount(18)}) AS total_discount
    FROM loaded_rides
    WHERE city IS NOT NULL AND date IS NOT NULL
        AND driver_id IN (SELECT driver_id FROM loaded_drivers WHERE name IS NOT NULL)
    GROUP BY ALL"""

# `csv_hand_over` parses dates before trimming; the staging load then also accepts ISO dates.
_EXPORTED_RIDES = f"""
    SELECT ride_id, driver_id, {cell("city")} AS city, {cell("date")} AS written,
        coalesce({PARSED_DATE}, CASE
            WHEN regexp_full_match(written, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND written >= '0001' THEN TRY_CAST(written AS DATE) END) AS day,
        {", ".join(f"{finite_or_null(c)} AS {c}" for c in _RIDE_RULES[1])}
    FROM rides_raw"""


def _build_outcomes_sql(
    source_sql: str, key: str, numeric_cols: list[str], invalid_date_expr: str = "false"
) -> str:
    return f"""
        SELECT *, CASE WHEN {invalid_date_expr} OR {" OR ".join(f"abs({c}) >= 1e12" for c in numeric_cols)}
                THEN 'bad_value'
            WHEN {key} IS NULL OR driver_id IS NULL THEN 'missing_id'
            WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'repeated_id'
            ELSE 'staged' END AS outcome
        FROM ({source_sql})"""


CSV_HAND_OVER_SQL = f"""
    SELECT 'rides_raw' AS table_name, city, outcome, count(*) AS n_rows,
        max(day) FILTER (outcome = 'staged') AS last_date,
        sum(round(TRY_CAST(fare::VARCHAR AS DECIMAL(38,24)), 6)) FILTER (outcome = 'staged')
            AS total_fare
    FROM ({_build_outcomes_sql(_EXPORTED_RIDES, *_RIDE_RULES, "written IS NOT NULL AND day IS NULL")})
    GROUP BY city, outcome
    UNION ALL SELECT 'drivers_raw', city, outcome, count(*), NULL, NULL
    FROM ({_build_outcomes_sql(_NORMALIZED_RAW_DRIVERS, *_DRIVER_RULES)}) GROUP BY city, outcome"""
