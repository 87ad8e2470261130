"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from kerbside.functions.columns import quoted

Schema = Mapping[str, str]

# The warehouse stores measures as exact decimals.
DECIMAL_TYPE = "decimal(18,6)"

# Expected headers and column types of the source CSV files.
RIDE_CSV: Schema = {
    "Ride_ID": "bigint",
    "Driver_ID": "bigint",
    "City": "string",
    "Date": "string",
    "Distance_km": "double",
    "Duration_min": "double",
    "Fare": "double",
    "Rating": "double",
    "Promo_Code": "string",
}
DRIVER_CSV: Schema = {
    "Driver_ID": "bigint",
    "Name": "string",
    "Age": "double",
    "City": "string",
    "Experience_Years": "double",
    "Average_Rating": "double",
    "Active_Status": "string",
}


def _doubles_to_decimals(schema: Schema) -> dict[str, str]:
    return {
        name: DECIMAL_TYPE if dtype == "double" else dtype
        for name, dtype in schema.items()
    }


RAW_RIDES: Schema = {header.lower(): dtype for header, dtype in RIDE_CSV.items()}
RAW_DRIVERS: Schema = {header.lower(): dtype for header, dtype in DRIVER_CSV.items()}
STAGED_RIDES: Schema = {**_doubles_to_decimals(RAW_RIDES), "date": "date"}
STAGED_DRIVERS: Schema = _doubles_to_decimals(RAW_DRIVERS)

DIM_CITY: Schema = {
    "city": "string",
    "state": "string",
    "country": "string",
    "region": "string",
}
DIM_PROMO: Schema = {
    "promo_code": "string",
    "promo_type": "string",
    "discount_percent": DECIMAL_TYPE,
    "discount_fixed_amount": DECIMAL_TYPE,
}
DIM_DATE: Schema = {
    "date": "date",
    "day": "smallint",
    "month": "smallint",
    "month_name": "string",
    "year": "int",
    "quarter": "smallint",
    "week_number": "smallint",
    "weekday_name": "string",
    "is_weekend": "boolean",
}
FACT_RIDES: Schema = {
    "ride_id": "bigint",
    "driver_id": "bigint",
    "city": "string",
    "promo_code": "string",
    "date": "date",
    "distance_km": DECIMAL_TYPE,
    "duration_min": DECIMAL_TYPE,
    "fare": DECIMAL_TYPE,
    "rating": DECIMAL_TYPE,
    "speed_kmh": "decimal(10,2)",
    "revenue_per_min": "decimal(10,4)",
    "long_ride": "boolean",
    "discount_amount": "decimal(10,2)",
}

# Ingestion metadata on each feed record, and the sort key for its versions (highest is latest).
ARRIVAL: Schema = {
    "arrival_id": "bigint",
    "received_at": "timestamp_ntz",
    "sent_at": "timestamp_ntz",
}
VERSION_ORDER = ("sent_at", "arrival_id")

CSV_LINES: Schema = {"file_id": "bigint", "line_no": "bigint", "line": "string"}

RIDE_MEASURES = ("distance_km", "duration_min", "fare", "rating")
DRIVER_MEASURES = ("age", "experience_years", "average_rating")

INPUT_TABLES: Mapping[str, Schema] = {
    "ride_csv_lines": CSV_LINES,
    "driver_csv_lines": CSV_LINES,
    "rides_raw": RAW_RIDES,
    "drivers_raw": RAW_DRIVERS,
    "rides_staged": STAGED_RIDES,
    "drivers_staged": STAGED_DRIVERS,
    "ride_feed": {**ARRIVAL, **STAGED_RIDES},
    "driver_feed": {**ARRIVAL, **STAGED_DRIVERS},
    "promo_terms": DIM_PROMO,
    "city_aliases": {"spelling": "string", "city": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
