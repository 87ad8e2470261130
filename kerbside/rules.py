"""Business rules: promotions, geography and the long-ride threshold.

Jobs take these as parameters and use the values here as defaults.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

NO_PROMO = "NO_PROMO"
LONG_RIDE_KM = 40

# Supported promotion types.
PERCENTAGE = "PERCENTAGE"
FIXED = "FIXED"
NO_DISCOUNT = "NONE"


@dataclass(frozen=True)
class PromoRule:
    """The terms of one promo code. `discount_percent` is a fraction: 0.10 means 10% off."""

    promo_type: str
    discount_percent: Decimal = Decimal(0)
    discount_fixed_amount: Decimal = Decimal(0)

    def __post_init__(self) -> None:
        if self.promo_type not in (PERCENTAGE, FIXED, NO_DISCOUNT):
            raise ValueError(f"unknown promo type {self.promo_type!r}")
        if not 0 <= self.discount_percent < 1:
            raise ValueError("discount_percent must be at least 0 and below 1")


@dataclass(frozen=True)
class Place:
    """The state and region of a city."""

    state: str
    region: str


PromoRules = Mapping[str, PromoRule]
Geography = Mapping[str, Place]

# Default promotion rules. Any other code gives no discount.
PROMO_RULES: PromoRules = {
    "DISCOUNT10": PromoRule(PERCENTAGE, discount_percent=Decimal("0.10")),
    "SAVE20": PromoRule(PERCENTAGE, discount_percent=Decimal("0.20")),
    "WELCOME5": PromoRule(FIXED, discount_fixed_amount=Decimal("5")),
}

# The cities served, all in one country. Any other city has no state or region.
COUNTRY = "United States"
GEOGRAPHY: Geography = {
    "Los Angeles": Place("California", "West Coast"),
    "San Francisco": Place("California", "West Coast"),
    "Chicago": Place("Illinois", "Midwest"),
    "New York": Place("New York", "East Coast"),
    "Miami": Place("Florida", "East Coast"),
}
