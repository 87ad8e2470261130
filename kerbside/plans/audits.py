"""Audits of staged rides: outliers, city spellings, discount estimates and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, lit, when

from kerbside.functions import measures
from kerbside.functions.aggregates import decimal_sum
from kerbside.functions.columns import alias_expressions
from kerbside.functions.lookups import lookup_region
from kerbside.operators.columns import summarise, unpivot_columns
from kerbside.operators.drift import distribution_drift
from kerbside.operators.joins import join_lookup, join_on, ensure_size_estimate
from kerbside.operators.quantiles import quantile, rank_value_counts
from kerbside.operators.versions import filter_by_incoming_keys, get_latest_records
from kerbside.rules import GEOGRAPHY, PROMO_RULES, Geography, PromoRules
from kerbside.schemas import RIDE_MEASURES, VERSION_ORDER

OUTLIER_VARIABLES = ("distance_km", "duration_min", "fare")


def find_ride_outliers(
    rides: DataFrame,
    variables: Sequence[str] = OUTLIER_VARIABLES,
    iqr_factor: float = 3,
) -> DataFrame:
    """Return values more than `iqr_factor` interquartile ranges outside their city's quartiles.

    Quartiles are exact and compared as decimals, so a value exactly on a bound is not flagged.
    """
    values = unpivot_columns(rides.select("city", *variables), keep=["city"])
    counts = summarise(values.filter("value IS NOT NULL"), values.columns, n="count(*)")
    group_cols = ["city", "variable"]
    quartiles = summarise(
        rank_value_counts(counts, group_cols),
        group_cols,
        q1=quantile(0.25),
        q3=quantile(0.75),
    )
    bounds_sql = f"struct(q1, q3, q1 - {iqr_factor} * (q3 - q1) AS low, q3 + {iqr_factor} * (q3 - q1) AS high)"
    bounds = summarise(
        quartiles,
        ["city"],
        **{
            f"{name}_fence": f"max(if(variable = '{name}', {bounds_sql}, NULL))"
            for name in variables
        },
    )
    with_bounds = join_lookup(
        rides,
        ensure_size_estimate(bounds),
        ["city"],
        null_safe=True,
        spread_by="ride_id",
    )
    is_outlier = " OR ".join(
        f"{v} NOT BETWEEN {v}_fence.low AND {v}_fence.high" for v in variables
    )
    structs = ", ".join(
        f"struct('{v}' AS variable, {v} AS value, {v}_fence.*)" for v in variables
    )
    return (
        with_bounds.filter(is_outlier)
        .selectExpr("ride_id", "city", f"inline(array({structs}))")
        .filter("value NOT BETWEEN low AND high")
        .select(
            "ride_id",
            "variable",
            "city",
            "value",
            *alias_expressions(
                q1="double(q1)", q3="double(q3)", side="if(value < low, 'low', 'high')"
            ),
        )
    )


def standardize_cities(
    rides: DataFrame, aliases: DataFrame, geography: Geography = GEOGRAPHY
) -> DataFrame:
    """Standardize each ride's city with one exact-match lookup in `aliases`, and add its region.

    An alias mapped to a null city marks an invalid value, and yields a null city.
    """
    city_lookup = aliases.selectExpr(
        "spelling AS raw_city", "city AS standard", "true AS mapped"
    )
    raw_cities = rides.selectExpr("ride_id", "city AS raw_city")
    mapped = join_lookup(
        raw_cities, city_lookup, ["raw_city"], spread_by="ride_id"
    ).selectExpr(
        "ride_id",
        "raw_city",
        "if(mapped, standard, raw_city) AS city",
        "coalesce(mapped, false) AS mapped",
    )
    return mapped.withColumn("region", lookup_region("city", geography))


def restate_discounts(
    rides: DataFrame, terms: DataFrame, rules: PromoRules = PROMO_RULES
) -> DataFrame:
    """Sum each promo code's discounts under both the built-in rules and the campaign `terms`.

    The rules don't cover campaigns, so the difference is the amount missing from the fact table.
    """
    promo_rides = rides.filter("promo_code IS NOT NULL")
    with_terms = join_lookup(
        promo_rides, terms.withColumn("listed", lit(True)), ["promo_code"]
    )
    builtin_discount = measures.rounded_discount("fare", "promo_code", rules)
    campaign_discount = measures.discount_from_columns(
        "fare", "promo_type", "discount_percent", "discount_fixed_amount"
    )
    with_discounts = with_terms.fillna({"listed": False}).withColumn(
        "builtin", builtin_discount
    )
    restated = when(col("listed"), campaign_discount).otherwise(col("builtin"))
    return summarise(
        with_discounts.withColumn("restated", restated),
        ["promo_code", "listed"],
        n_rides="count(*)",
        builtin_discount=decimal_sum("builtin", scale=2),
        restated_discount=decimal_sum("restated", scale=2),
    )


def reconcile_measures(rides: DataFrame, rules: PromoRules = PROMO_RULES) -> DataFrame:
    """Compare the exploration and warehouse measures for the same rides, per promo code.

    They differ by design: only the warehouse rounds discounts and sets the long-ride flag to false
    when the distance is null.
    """
    with_discounts = rides.withColumn(
        "unrounded", measures.unrounded_discount("fare", "promo_code", rules)
    )
    flags_match = equal_null(
        measures.long_ride("distance_km"), measures.fact_long_ride("distance_km")
    )
    return summarise(
        with_discounts.withColumn("rounded", F.round("unrounded", 2)),
        ["promo_code"],
        n_rides="count(*)",
        discount_unrounded=F.sum(measures.discount_amount("fare", "promo_code", rules)),
        discount_rounded=decimal_sum("rounded", scale=2),
        n_discount_differs="count_if(unrounded != rounded)",
        n_long_ride_differs=count_if(~flags_match),
    )


def compute_delivery_drift(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute per-city distribution drift between the staged rides and the feed's new rides.

    New rides are deduplicated to their latest version. Updates to staged rides are excluded.
    """
    columns = ["ride_id", "city", *RIDE_MEASURES, *VERSION_ORDER]
    incoming = feed.filter("ride_id IS NOT NULL").select(columns)
    existing_ids = filter_by_incoming_keys(
        staged.select("ride_id"), incoming, ["ride_id"]
    )
    new_rides = join_on(
        get_latest_records(incoming, ["ride_id"], VERSION_ORDER),
        existing_ids,
        ["ride_id"],
        "left_anti",
    )
    return distribution_drift(staged, new_rides, ["city"], RIDE_MEASURES)
