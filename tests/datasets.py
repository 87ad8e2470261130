"""Builders for test input tables. All rows, names and malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import (
    DRIVER_CSV,
    DECIMAL_TYPE,
    INPUT_TABLES,
    RIDE_CSV,
    Schema,
    to_ddl,
)

# Disable broadcast joins and partition coalescing to exercise salted joins and partitioned ranking.
# The time zone has a DST gap on 2025-03-09, which the feed timestamps span.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Test scenarios for every entry point, as (data fixture name, session config overrides).
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_at_large_scale": ("awkward_dir", LARGE_SCALE_CONFIG),
    "empty": ("empty_dir", {}),
}

# Eight rides and five drivers that satisfy all constraints.
RIDES_CSV = """\
Ride_ID,Driver_ID,City,Date,Distance_km,Duration_min,Fare,Rating,Promo_Code
1,101,Miami,11/1/2024,10.0,20,18.00,4.0,DISCOUNT10
2,101,Miami,11/2/2024,40.0,60,40.00,5.0,SAVE20
3,102,Chicago,11/03/2024,40.1,30,60.00,3.0,WELCOME5
4,102,New York,11/4/2024,5.0,15,12.00,4.5,
5,103,Los Angeles,12/30/2024,7.0,9,10.02,2.0,SAVE20
6,103,San Francisco,1/3/2021,45.0,90,90.00,5.0,NA
7,104,Austin,2/29/2024,12.0,24,24.00,3.5,OTHER15
8,104,Miami,11/1/2024,50.0,50,100.00,3.0,DISCOUNT10
"""
DRIVERS_CSV = '''\
Driver_ID,Name,Age,City,Experience_Years,Average_Rating,Active_Status
101,Ana Diaz,30,Miami,2,4.5,Active
102,Bo Chen,45,Chicago,8,4.0,Active
103,Cy Park,28,Los Angeles,1,3.8,Inactive
104,Ana Diaz,52,Seattle,11,4.9,Inactive
105,"Ross, Eli ""E""",39,New York,5,4.2,Active
'''

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    DECIMAL_TYPE: pa.decimal128(18, 6),
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with its own config and temporary views."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def _create_arrow_table(columns: Schema, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], /, **columns: str
) -> DataFrame:
    """Create a DataFrame with column names and types given as keyword arguments."""
    return spark.createDataFrame(_create_arrow_table(columns, rows), to_ddl(columns))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of an input table."""
    return create_df(spark, rows, **INPUT_TABLES[table_name])


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(INPUT_TABLES[table_name], rows), path)


def write_csv_files(data_dir: Path) -> tuple[str, str]:
    """Write the valid ride and driver CSV files to separate directories and return both paths."""
    for name, text in (("rides", RIDES_CSV), ("drivers", DRIVERS_CSV)):
        (data_dir / name).mkdir()
        (data_dir / name / f"{name}.csv").write_text(text)
    return str(data_dir / "rides"), str(data_dir / "drivers")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `data_dir`. Those missing from `tables` are written empty."""
    for table_name in INPUT_TABLES:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def exact(value: object) -> Decimal | None:
    """Convert a number or numeric string to a Decimal, preserving None."""
    return None if value is None else Decimal(str(value))


def make_staged_ride(
    ride_id, driver_id=1, city="Miami", day=date(2024, 3, 5), fare=20, **overrides
):
    """Build a staged ride row, using defaults for unspecified values."""
    values = {"km": 10, "minutes": 20, "rating": 4, "code": "NO_PROMO", **overrides}
    measures = map(exact, (values["km"], values["minutes"], fare, values["rating"]))
    return (ride_id, driver_id, city, day, *measures, values["code"])


def make_staged_driver(driver_id, name="Ana Diaz", status="Active") -> tuple:
    """Build a staged driver row, using defaults for unspecified values."""
    return (driver_id, name, exact(30), "Miami", exact(2), exact(4.5), status)


def make_feed_record(arrival_id: int, sent_minute: int, record: tuple) -> tuple:
    """Add feed metadata to a record, with `received_at` one minute after `sent_at`."""
    sent_at = datetime(2025, 3, 1) + timedelta(minutes=sent_minute)
    return (arrival_id, sent_at + timedelta(minutes=1), sent_at, *record)


_EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " \t\r\n",
        "NA",
        " NA\t",
        "miami",
        " Miami",
        "New\u00a0York",
        "a,b",
    ),
    *(
        'say "hi"',
        "back\\slash",
        "end\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "it's",
        "x" * 3000,
    ),
    *("Ca\u00f1ada", "Can\u0303ada", "\uff21", "\U0001f695"),
]
_CITIES = [
    "Miami",
    "Miami",
    "New York",
    "Chicago",
    "Los Angeles",
    "San Francisco",
    "Austin",
]
_PROMO_CODES = ["NO_PROMO"] * 4 + ["DISCOUNT10", "SAVE20", "WELCOME5"]
_EDGE_CASE_PROMO_CODES = [
    None,
    "",
    "save20",
    "ZED",
    "THIRD",
    "FREE",
    "NEARLY",
    "MINUS",
    "FLAT",
    "VAGUE",
    "NA",
]
_EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    40.0,
    5e-7,
    1.0000005,
    1e-9,
]
_EDGE_CASE_DECIMALS = [
    None,
    None,
    "0",
    "-3.5",
    "40",
    "40.000001",
    "0.000001",
    "10.02",
    "-10.02",
    "0.045",
]
_HUGE_DECIMALS = [
    "999999999999.999999",
    "-899999999.955",
    "899999999.954999",
    "399999999.98",
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2/30/2024",
        "2/29/2023",
        "2/29/2024",
        "2/29/1900",
        "13/1/2024",
        "0/0/0000",
    ),
    *(
        "1/1/0000",
        "10/10/1582",
        "1/1/0001",
        "12/31/9999",
        "2024-11-05",
        "1/5/24",
        " 1/5/2024",
    ),
    *(
        "1/5/2024\n",
        "1/5/2024 x",
        "001/5/2024",
        "\uff11/5/2024",
        "12/30/2011",
        "12/30/2024",
    ),
]
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        "NA",
        '"NA"',
        '""',
        " \t",
        "abc",
        "NaN",
        "Infinity",
        "1e400",
        "1e2",
        "+7",
        "7.",
        ".5",
    ),
    *(
        "7.0",
        "12d",
        "0x10",
        "$14.20",
        '" 8 "',
        ' "9" ',
        '"1,5"',
        "9223372036854775808",
        "1e12",
    ),
    *('"a ""b"", c"', "back\\", "\uff17", "-0", "0.0000005"),
]


def generate_edge_case_tables(
    seed: int = 0, n_rides: int = 900
) -> dict[str, list[tuple]]:
    """Generate all input tables with invalid values and skew (one driver has a third of rides)."""
    rng = random.Random(seed)

    def maybe_replace(value, edge_cases, probability=0.1):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def skewed_driver_id():
        return 1 if rng.random() < 1 / 3 else rng.randrange(-3, 70)

    def random_ride_measures():
        km = round(rng.lognormvariate(2.2, 0.9), 1)
        minutes = float(round(km * rng.uniform(1.2, 3) + 2))
        fare = round(3 + 1.2 * km + 0.3 * minutes + rng.gauss(0, 1.5), 2)
        return km, minutes, fare, rng.randrange(20, 51) / 10

    def random_driver_measures():
        return (
            float(rng.randrange(10, 110)),
            float(rng.randrange(-2, 25)),
            rng.randrange(56) / 10,
        )

    def make_ride(ride_id, driver_id, day, make_number):
        city = maybe_replace(rng.choice(_CITIES), _EDGE_CASE_STRINGS)
        code = maybe_replace(rng.choice(_PROMO_CODES), _EDGE_CASE_PROMO_CODES)
        # Keep all measures valid for one city so that some averages are non-null.
        measures = [
            make_number(value, 0 if city == "Chicago" else 0.05)
            for value in random_ride_measures()
        ]
        return (ride_id, driver_id, city, day, *measures, code)

    def make_driver(driver_id, make_number):
        age, years, rating = (
            make_number(value, 0.1) for value in random_driver_measures()
        )
        name = maybe_replace(
            rng.choice(["Ana Diaz", "Bo Chen", "Cy Park"]),
            [None] * 9 + _EDGE_CASE_STRINGS,
            0.3,
        )
        status = maybe_replace(rng.choice(["Active", "Inactive"]), [None, "active", ""])
        city = maybe_replace(rng.choice(_CITIES), _EDGE_CASE_STRINGS)
        return (
            driver_id,
            "Fleet" if driver_id == 1 else name,
            age,
            city,
            years,
            rating,
            status,
        )

    def make_double(value, probability):
        return maybe_replace(
            maybe_replace(value, _EDGE_CASE_DOUBLES, probability),
            [1e12, -2e15],
            probability / 20,
        )

    def make_decimal(value, probability):
        return exact(
            maybe_replace(
                maybe_replace(value, _EDGE_CASE_DECIMALS, 2 * probability),
                _HUGE_DECIMALS,
                probability / 5,
            )
        )

    def random_date():
        near_new_year = date(2024, 12, 1) + timedelta(days=rng.randrange(45))
        return maybe_replace(near_new_year, [None, date(2024, 2, 29)])

    def random_date_string():
        return maybe_replace(
            f"{rng.randint(1, 12)}/{rng.randint(1, 28):02}/2024", _EDGE_CASE_DATES, 0.2
        )

    def make_raw_ride():
        ride_id = maybe_replace(rng.randrange(10 * n_rides), [None, 7, 2**62], 0.05)
        return make_ride(
            ride_id,
            maybe_replace(skewed_driver_id(), [None], 0.03),
            random_date_string(),
            make_double,
        )

    def make_raw_driver():
        return make_driver(
            maybe_replace(rng.randrange(90), [None, 1], 0.06), make_double
        )

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_feed(records):
        start = datetime(2025, 3, 9)
        sent_records = [
            (start + timedelta(minutes=20 * rng.randrange(12)), *record)
            for record in records
        ]
        sent_records = with_duplicates(sent_records)
        delays = [-1, 0, 0.5, 59, 3600, 3600.000001, 9000, 2_000_000]
        return [
            (arrival_id, row[0] + timedelta(seconds=rng.choice(delays)), *row)
            for arrival_id, row in zip(
                rng.sample(range(-50, 10 * len(sent_records)), len(sent_records)),
                sent_records,
            )
        ]

    def make_csv_lines(schema, make_row, n_rows):
        def format_field(value):
            text = (
                ""
                if value is None
                else str(value).replace("\n", " ").replace("\r", " ")
            )
            if "," in text or '"' in text or rng.random() < 0.05:
                text = '"' + text.replace('"', '""') + '"'
            return maybe_replace(text, _EDGE_CASE_CSV_FIELDS, 0.04)

        names = list(schema)
        headers = [
            names,
            names[::-1],
            [
                "CITY",
                "depotFee (USD)",
                "",
                *names,
                "city",
                "%",
                "a, b",
                "city_2",
                "Age ",
            ],
            [*names, "CITY", "\u00c9tat", "aBcD"],
            names[1:],
            [*names, "City"],
        ]
        lines = [(99, 2, "a file that has lost its first line")]
        for file_id, header in enumerate(headers):
            file_lines = [
                ",".join(f' "{h}"\t' if "," in h or file_id == 1 else h for h in header)
            ]
            for _ in range(n_rows):
                values = dict(zip(names, make_row()))
                fields = [format_field(values.get(name, "extra")) for name in header]
                malformed_rows = [[], [" \t"], fields[:3], [*fields, ""], ["", ""]]
                file_lines.append(",".join(maybe_replace(fields, malformed_rows)))
            lines += [
                (file_id, line_no, text) for line_no, text in enumerate(file_lines, 1)
            ]
        rng.shuffle(lines)
        return lines

    def make_feed_ride():
        ride_id = maybe_replace(
            rng.randrange(n_rides * 4 // 5, n_rides * 6 // 5), [None, 5, 5, 5], 0.2
        )
        return make_ride(
            ride_id,
            maybe_replace(skewed_driver_id(), [None], 0.03),
            random_date(),
            make_decimal,
        )

    def make_feed_driver():
        return make_driver(maybe_replace(rng.randrange(90), [None]), make_decimal)

    large_discount_cases = enumerate(product(_HUGE_DECIMALS, ["DISCOUNT10", "SAVE20"]))
    return {
        "ride_csv_lines": make_csv_lines(RIDE_CSV, make_raw_ride, n_rides // 6),
        "driver_csv_lines": make_csv_lines(DRIVER_CSV, make_raw_driver, 25),
        "rides_raw": with_duplicates([make_raw_ride() for _ in range(n_rides)]),
        "drivers_raw": with_duplicates([make_raw_driver() for _ in range(80)])
        + [make_driver(None, make_double)] * 2,
        "rides_staged": [
            *(
                make_ride(i - 10, skewed_driver_id(), random_date(), make_decimal)
                for i in range(n_rides)
            ),
            *(
                make_staged_ride(-20 - i, fare=fare, code=code)
                for i, (fare, code) in large_discount_cases
            ),
        ],
        "drivers_staged": [
            make_driver(i, make_decimal) for i in [*range(60), *range(80, 85)]
        ],
        "ride_feed": make_feed([make_feed_ride() for _ in range(n_rides * 2 // 3)]),
        "driver_feed": make_feed([make_feed_driver() for _ in range(90)]),
        "promo_terms": [
            (code, discount_type, exact(rate), exact(amount))
            for code, discount_type, rate, amount in [
                ("SAVE20", "FIXED", "0", "1.005"),
                ("THIRD", "PERCENTAGE", "0.333333", "0"),
                ("FREE", "PERCENTAGE", "1", "0"),
                ("NEARLY", "PERCENTAGE", "0.999999", None),
                ("MINUS", "PERCENTAGE", "-0.1", "0"),
                ("FLAT", "FIXED", None, None),
                ("VAGUE", None, "0.5", "2"),
                ("UNUSED", "NONE", "0", "0"),
            ]
        ],
        "city_aliases": [
            ("miami", "Miami"),
            (" Miami", "miami"),
            ("", None),
            ("Chicago", "Waco"),
        ],
    }
