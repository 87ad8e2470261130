"""Date parsing and calendar attributes, independent of locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayname,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    monthname,
    quarter,
    rlike,
    substring_index,
    weekday,
    weekofyear,
    when,
)

from kerbside.functions.columns import ColumnOrName, as_column

MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

_DATE_PARTS = {
    "day": (dayofmonth, "smallint"),
    "month": (F.month, "smallint"),
    "quarter": (quarter, "smallint"),
    "year": (F.year, "int"),
}


def matches_date_format(text: ColumnOrName) -> Column:
    """Check that the entire string has month/day/year format, without validating the date."""
    return rlike(text, lit(MONTH_DAY_YEAR_PATTERN))


def parse_month_day_year(text: ColumnOrName) -> Column:
    """Parse a date such as `1/5/2024` or `01/05/2024`; null for other formats or invalid dates.

    Reordering the parts and casting is faster than parsing with a date pattern, and doesn't
    depend on the session's parser policy or time zone.
    """
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    iso = when(
        matches_date_format(text) & (year != "0000"), concat_ws("-", year, month, day)
    )
    return iso.try_cast("date")


def date_part(date: ColumnOrName, part: str) -> Column:
    """Extract the `day`, `month`, `quarter` or `year`, cast to its type in the date dimension."""
    if part not in _DATE_PARTS:
        raise ValueError(f"part must be one of {', '.join(_DATE_PARTS)}")
    extract, data_type = _DATE_PARTS[part]
    return extract(date).cast(data_type)


def weekday_label(date: ColumnOrName) -> Column:
    """Return the abbreviated weekday name, `Mon` to `Sun`."""
    return dayname(date)


def month_label(date: ColumnOrName) -> Column:
    """Return the abbreviated month name, `Jan` to `Dec`."""
    return monthname(date)


def iso_week(date: ColumnOrName) -> Column:
    """Return the ISO 8601 week. Don't pair it with the calendar year: 2024-12-30 is in week 1."""
    return weekofyear(date)


def is_weekend(date: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday, and false for weekdays and null dates."""
    return coalesce(weekday(date) >= 5, lit(False))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour.

    `date_trunc` converts through the session time zone, which would shift the hour skipped at
    the start of daylight saving time.
    """
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
