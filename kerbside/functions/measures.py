"""Per-ride measures for exploratory analysis and the warehouse.

Exploratory measures use unrounded doubles and propagate nulls. Warehouse measures (`fact_*`) use
decimals rounded once, half away from zero, and their long-ride flag is never null.

A fare is what the customer paid after any discount, so a 10% discount equals 1/9 of the fare,
not 1/10.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from kerbside.functions.columns import ColumnOrName, as_column
from kerbside.functions.lookups import map_values
from kerbside.functions.numbers import finite, quotient_overflows, rounded_quotient
from kerbside.rules import FIXED, LONG_RIDE_KM, PERCENTAGE, PROMO_RULES, PromoRules

MINUTES_PER_HOUR = 60

# Decimal precision and scale of the fact table's two rate columns.
SPEED_PRECISION_SCALE = (10, 2)
REVENUE_PER_MIN_PRECISION_SCALE = (10, 4)

# Wide enough for the discount on any fare at any rate below 1.
MONEY_TYPE = "decimal(22,2)"


def speed_kmh(distance: ColumnOrName, duration: ColumnOrName) -> Column:
    """Compute speed in km/h from kilometres and minutes; null if the duration is zero."""
    return finite(try_divide(as_column(distance) * MINUTES_PER_HOUR, duration))


def revenue_per_min(fare: ColumnOrName, duration: ColumnOrName) -> Column:
    """Compute the fare per minute; null if the duration is zero."""
    return finite(try_divide(fare, duration))


def long_ride(distance: ColumnOrName, threshold: float = LONG_RIDE_KM) -> Column:
    """Check whether the distance exceeds the threshold; null for a null or non-finite distance."""
    return finite(distance) > threshold


def discount_amount(
    fare: ColumnOrName, code: ColumnOrName, rules: PromoRules = PROMO_RULES
) -> Column:
    """Estimate the unrounded discount. Only percentage discounts require a non-null fare."""
    return _discount(as_column(fare).cast("double"), code, rules, "double")


def fact_speed_kmh(distance: ColumnOrName, duration: ColumnOrName) -> Column:
    """Compute speed as `decimal(10,2)`; null if it is undefined or overflows."""
    return rounded_quotient(
        as_column(distance) * MINUTES_PER_HOUR, duration, *SPEED_PRECISION_SCALE
    )


def fact_revenue_per_min(fare: ColumnOrName, duration: ColumnOrName) -> Column:
    """Compute the fare per minute as `decimal(10,4)`; null if it is undefined or overflows."""
    return rounded_quotient(fare, duration, *REVENUE_PER_MIN_PRECISION_SCALE)


def fact_long_ride(distance: ColumnOrName, threshold: float = LONG_RIDE_KM) -> Column:
    """Check whether the distance exceeds the threshold; false for a null distance."""
    return coalesce(long_ride(distance, threshold), lit(False))


def fact_discount_amount(
    fare: ColumnOrName, code: ColumnOrName, rules: PromoRules = PROMO_RULES
) -> Column:
    """Compute the discount as `decimal(10,2)`; null if it is undefined or overflows."""
    return _discount(as_column(fare), code, rules, "decimal(10,2)")


def fact_overflow_conditions(rules: PromoRules = PROMO_RULES) -> dict[str, Column]:
    """Map each rounded measure to a condition flagging staged rides where it overflows to null."""
    speed_numerator = col("distance_km") * MINUTES_PER_HOUR
    discount = fact_discount_amount("fare", "promo_code", rules)
    return {
        "speed_kmh": quotient_overflows(
            speed_numerator, "duration_min", *SPEED_PRECISION_SCALE
        ),
        "revenue_per_min": quotient_overflows(
            "fare", "duration_min", *REVENUE_PER_MIN_PRECISION_SCALE
        ),
        "discount_amount": isnotnull("fare") & isnull(discount),
    }


def rounded_discount(
    fare: ColumnOrName, code: ColumnOrName, rules: PromoRules = PROMO_RULES
) -> Column:
    """Compute the discount rounded to cents, using a decimal type wide enough for any fare."""
    return _discount(as_column(fare), code, rules, MONEY_TYPE)


def unrounded_discount(
    fare: ColumnOrName, code: ColumnOrName, rules: PromoRules = PROMO_RULES
) -> Column:
    """Compute the discount on a decimal fare to 16 places, enough to detect fractional cents."""
    return _discount(as_column(fare), code, rules, "decimal(36,16)")


def discount_from_columns(
    fare: ColumnOrName,
    promo_type: ColumnOrName,
    rate: ColumnOrName,
    fixed_amount: ColumnOrName,
) -> Column:
    """Compute the discount from promo columns, rounded to cents; null for a rate outside [0, 1)."""
    rate = as_column(rate)
    valid_rate = when((rate >= 0) & (rate < 1), rate).cast("decimal(6,6)")
    pct_amount = as_column(fare) * valid_rate / (1 - valid_rate).cast("decimal(7,6)")
    amounts = {
        PERCENTAGE: pct_amount.cast(MONEY_TYPE),
        FIXED: as_column(fixed_amount).cast(MONEY_TYPE),
    }
    return map_values(promo_type, amounts, lit(0).cast(MONEY_TYPE))


def _discount(
    fare: Column, code: ColumnOrName, rules: PromoRules, data_type: str
) -> Column:
    amounts = {}
    for name, rule in rules.items():
        if rule.promo_type == PERCENTAGE:
            rate = Fraction(rule.discount_percent)
            discount_ratio = rate / (1 - rate)
            # A ten-digit divisor makes Spark compute the decimal quotient with scale 17.
            divisor = lit(discount_ratio.denominator).cast("decimal(10,0)")
            amounts[name] = (fare * discount_ratio.numerator / divisor).try_cast(
                data_type
            )
        elif rule.promo_type == FIXED:
            amounts[name] = lit(rule.discount_fixed_amount).try_cast(data_type)
    return map_values(code, amounts, lit(0).cast(data_type))
