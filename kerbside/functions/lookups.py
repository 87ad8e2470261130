"""Exact-match lookups in small mappings that are known when the query plan is built."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from kerbside.functions.columns import ColumnOrName, as_column
from kerbside.rules import GEOGRAPHY, NO_DISCOUNT, PROMO_RULES, Geography, PromoRules


def map_values(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map a key to its literal or column in `mapping`, falling back to `default`.

    For a mapping stored in a table, use `operators.joins.join_lookup`.
    """
    key = as_column(key)
    result = None
    for lookup_key, value in mapping.items():
        matches = key == lookup_key
        result = when(matches, value) if result is None else result.when(matches, value)
    return lit(default) if result is None else result.otherwise(default)


def lookup_state(city: ColumnOrName, geography: Geography = GEOGRAPHY) -> Column:
    """Return the state for a city, or null if the city is unknown."""
    states = {name: location.state for name, location in geography.items()}
    return map_values(city, states).cast("string")


def lookup_region(city: ColumnOrName, geography: Geography = GEOGRAPHY) -> Column:
    """Return the region for a city, or null if the city is unknown."""
    regions = {name: location.region for name, location in geography.items()}
    return map_values(city, regions).cast("string")


def lookup_promo_type(code: ColumnOrName, rules: PromoRules = PROMO_RULES) -> Column:
    """Return the type of a promo code, or `NONE` if no rule matches."""
    return map_values(
        code, {name: rule.promo_type for name, rule in rules.items()}, NO_DISCOUNT
    )
