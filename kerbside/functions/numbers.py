"""Numeric parsing, overflow checks and exact rounding."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, pmod, signum, try_divide, when

from kerbside.functions.columns import ColumnOrName, as_column

# Validate strings before casting, because Spark also accepts "NaN", "0x1p3", "12d" and similar.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string as a 64-bit integer; null if invalid."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string in decimal or scientific notation as a finite double; null if invalid."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), finite(text.try_cast("double")))


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round down to a multiple of `step`. For example, -1 with a step of 5 gives -5."""
    if step < 1:
        raise ValueError("step must be a positive whole number")
    floored = floor(value).cast("bigint")
    return floored - pmod(floored, step)


def quotient_overflows(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Check whether the rounded quotient of two decimals overflows `decimal(precision, scale)`."""
    limit_in_half_units = 2 * 10**precision - 1
    reaches_limit = (
        F.abs(numerator) * (2 * 10**scale) >= F.abs(denominator) * limit_in_half_units
    )
    return (as_column(denominator) != 0) & reaches_limit


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide two decimals, rounding half away from zero to `decimal(precision, scale)`.

    Returns null for a null input, a zero denominator or an overflow.

    Native decimal division would round twice, first to Spark's result type. Instead, a double
    estimate gives the two nearest candidates, and exact decimal multiplication resolves near-ties.
    """
    if precision > 12:
        raise ValueError("a double cannot place a quotient of more than 12 digits")
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    estimate = try_divide(
        numerator.cast("double") * 10**scale, denominator.cast("double")
    )
    magnitude = least(F.abs(estimate), lit(10.0**precision))
    floored = floor(magnitude)
    fraction = magnitude - floored
    reaches_midpoint = F.abs(numerator) * (2 * 10**scale) >= F.abs(denominator) * (
        (floored * 2 + 1).cast(f"decimal({precision + 1},0)")
    )
    should_round_up = (fraction > 0.51) | ((fraction > 0.49) & reaches_midpoint)
    unscaled = (floored + should_round_up.cast("bigint")) * signum(estimate).cast(
        "bigint"
    )
    rounded = unscaled.cast(f"decimal({precision + 1},0)") * lit(
        Decimal(1).scaleb(-scale)
    )
    return when(F.abs(unscaled) < 10**precision, rounded).cast(
        f"decimal({precision},{scale})"
    )
