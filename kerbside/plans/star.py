"""Star schema transformations: four dimensions, the rides fact table and their validation rules.

Dimensions use natural keys and keep no history. `plans.warehouse` writes the tables defined here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    grouping,
    isnull,
    lit,
    nullif,
    when,
)

from kerbside import schemas
from kerbside.functions import dates, measures
from kerbside.functions.columns import alias_expressions
from kerbside.functions.lookups import (
    map_values,
    lookup_promo_type,
    lookup_region,
    lookup_state,
)
from kerbside.functions.text import concat_reasons
from kerbside.operators.columns import distinct_rows, drop_null_keys
from kerbside.operators.joins import join_sparse_lookup, join_on
from kerbside.planning import fits_broadcast
from kerbside.rules import (
    COUNTRY,
    GEOGRAPHY,
    LONG_RIDE_KM,
    PROMO_RULES,
    Geography,
    PromoRules,
)
from kerbside.schemas import DECIMAL_TYPE, RIDE_MEASURES, STAGED_DRIVERS
from kerbside.sources.scratch import materialize

FACT = "fact_rides"
DIM_DRIVERS = "dim_drivers"
DIM_CITY = "dim_city"
DIM_PROMO = "dim_promo"
DIM_DATE = "dim_date"
# The fact table's most frequent dimension keys, stored so joins can salt them without a scan.
HOT_KEYS = "hot_fact_keys"

# The leading columns of each table. Merging a feed appends metadata columns after them.
DECLARED_COLUMNS = {
    FACT: schemas.FACT_RIDES,
    DIM_DRIVERS: STAGED_DRIVERS,
    DIM_CITY: schemas.DIM_CITY,
    DIM_PROMO: schemas.DIM_PROMO,
    DIM_DATE: schemas.DIM_DATE,
}

# Each dimension's primary key. The fact table's foreign key has the same name.
DIMENSION_KEYS = {
    DIM_DRIVERS: "driver_id",
    DIM_CITY: "city",
    DIM_PROMO: "promo_code",
    DIM_DATE: "date",
}
FACT_KEYS = ("ride_id", *DIMENSION_KEYS.values())
# The dimensions derived from ride data.
RIDE_DIMENSION_KEYS = {
    name: key for name, key in DIMENSION_KEYS.items() if name != DIM_DRIVERS
}

UNKNOWN_DRIVER = "unknown_driver"
NAMELESS_DRIVER = "nameless_driver"


def filter_named_drivers(drivers: DataFrame) -> DataFrame:
    """Return drivers with a non-null name, as the star schema requires. Empty names are valid."""
    return drop_null_keys(drivers, ["name"])


def dim_drivers(drivers: DataFrame) -> DataFrame:
    """Build the driver dimension from all named drivers, including those without rides.

    Only exact duplicates are removed. Conflicting records for an id are kept so that the primary
    key check detects them.
    """
    return distinct_rows(filter_named_drivers(drivers), list(STAGED_DRIVERS))


def dim_city(rides: DataFrame, geography: Geography = GEOGRAPHY) -> DataFrame:
    """Return each distinct ride city with its state, country and region."""
    return _get_distinct_keys(rides, "city").withColumns(
        {
            "state": lookup_state("city", geography),
            "country": lit(COUNTRY),
            "region": lookup_region("city", geography),
        }
    )


def dim_promo(rides: DataFrame, rules: PromoRules = PROMO_RULES) -> DataFrame:
    """Return each distinct promo code in `rides` with its type, discount rate and fixed amount."""
    rates = {code: rule.discount_percent for code, rule in rules.items()}
    amounts = {code: rule.discount_fixed_amount for code, rule in rules.items()}
    return _get_distinct_keys(rides, "promo_code").withColumns(
        {
            "promo_type": lookup_promo_type("promo_code", rules),
            "discount_percent": map_values("promo_code", rates, 0).cast(DECIMAL_TYPE),
            "discount_fixed_amount": map_values("promo_code", amounts, 0).cast(
                DECIMAL_TYPE
            ),
        }
    )


def dim_date(rides: DataFrame) -> DataFrame:
    """Return each distinct ride date with its calendar attributes."""
    return _get_distinct_keys(rides, "date").withColumns(
        {
            "day": dates.date_part("date", "day"),
            "month": dates.date_part("date", "month"),
            "month_name": dates.month_label("date"),
            "year": dates.date_part("date", "year"),
            "quarter": dates.date_part("date", "quarter"),
            "week_number": dates.iso_week("date").cast("smallint"),
            "weekday_name": dates.weekday_label("date"),
            "is_weekend": dates.is_weekend("date"),
        }
    )


def build_ride_dimensions(
    rides: DataFrame, rules: PromoRules = PROMO_RULES, geography: Geography = GEOGRAPHY
) -> dict[str, DataFrame]:
    """Build the city, promo and date dimensions from `rides`, keyed by table name."""
    return {
        DIM_CITY: dim_city(rides, geography),
        DIM_PROMO: dim_promo(rides, rules),
        DIM_DATE: dim_date(rides),
    }


def extract_dimension_values(rides: DataFrame) -> DataFrame:
    """Extract the distinct cities, promo codes and dates, including nulls, in a single scan.

    Each row holds one key of the dimension in `table_name`; the other two key columns are null.
    This small result can be passed to `build_ride_dimensions` in place of the rides.
    """
    keys = list(RIDE_DIMENSION_KEYS.values())
    name_exprs = (
        when(grouping(key) == 0, name) for name, key in RIDE_DIMENSION_KEYS.items()
    )
    grouped = rides.groupingSets([[key] for key in keys], *keys)
    return grouped.agg(*alias_expressions(table_name=coalesce(*name_exprs)))


def _get_distinct_keys(rides: DataFrame, key: str) -> DataFrame:
    return distinct_rows(drop_null_keys(rides, [key]), [key])


def fact_rides(
    rides: DataFrame,
    rules: PromoRules = PROMO_RULES,
    long_ride_km: float = LONG_RIDE_KM,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project staged rides to the fact columns followed by `keep`, with no validation or shuffle."""
    return rides.select(
        *FACT_KEYS,
        *RIDE_MEASURES,
        *alias_expressions(
            speed_kmh=measures.fact_speed_kmh("distance_km", "duration_min"),
            revenue_per_min=measures.fact_revenue_per_min("fare", "duration_min"),
            long_ride=measures.fact_long_ride("distance_km", long_ride_km),
            discount_amount=measures.fact_discount_amount("fare", "promo_code", rules),
        ),
        *keep,
    )


def oversized_measures(rides: DataFrame, rules: PromoRules = PROMO_RULES) -> DataFrame:
    """Return the ids and inputs of rides whose fact measures overflow, as listed in `measures`."""
    flagged_df = rides.withColumn(
        "measures", concat_reasons(**measures.fact_overflow_conditions(rules))
    )
    return flagged_df.filter("measures != ''").select(
        "ride_id", "distance_km", "duration_min", "fare", "promo_code", "measures"
    )


def with_driver_rejection_reason(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add a `driver_fault` column: `unknown_driver`, `nameless_driver` or null.

    If the driver lookup is too large to broadcast, only the rides' distinct driver ids are checked
    against it. The invalid ids, normally few, are then joined back to avoid shuffling the rides.
    """
    driver_lookup = drivers.selectExpr("driver_id", "name IS NOT NULL AS _named")
    reason = expr(
        f"""CASE WHEN _named IS NULL AND driver_id IS NOT NULL THEN '{UNKNOWN_DRIVER}'
                 WHEN NOT _named THEN '{NAMELESS_DRIVER}' END"""
    )

    def with_reason(df: DataFrame) -> DataFrame:
        joined_df = join_on(df, driver_lookup, ["driver_id"], "left")
        return joined_df.withColumn("driver_fault", reason).drop("_named")

    if fits_broadcast(driver_lookup):
        return with_reason(rides)
    invalid_ids = with_reason(_get_distinct_keys(rides, "driver_id")).filter(
        "driver_fault IS NOT NULL"
    )
    return join_sparse_lookup(rides, materialize(invalid_ids), ["driver_id"])


def with_rejection_reasons(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add `reasons`, listing the star schema rules each ride violates (an empty string if none)."""
    null_key_reasons = concat_reasons(
        **{f"null_{key}": isnull(key) for key in FACT_KEYS}
    )
    reasons = concat_ws(",", nullif(null_key_reasons, lit("")), "driver_fault")
    checked_df = with_driver_rejection_reason(rides, drivers)
    return checked_df.withColumn("reasons", reasons).drop("driver_fault")


def filter_complete_rides(rides: DataFrame) -> DataFrame:
    """Return staged rides with no null dimension keys, without checking that the driver exists."""
    return drop_null_keys(rides, DIMENSION_KEYS.values())


def filter_accepted_rides(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return staged rides that qualify for the fact table, so reports can run before a load."""
    checked_df = with_driver_rejection_reason(filter_complete_rides(rides), drivers)
    return checked_df.filter("driver_fault IS NULL").drop("driver_fault")
