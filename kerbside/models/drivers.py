"""Driver models: city-adjusted ratings and driver segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kerbside.functions.numbers import to_double_literal
from kerbside.operators.clustering import k_means
from kerbside.operators.columns import summarise
from kerbside.operators.crossed_effects import fit_subject_effects
from kerbside.operators.ranking import with_running_totals
from kerbside.sources.scratch import materialize

CLUSTER_FEATURES = ("avg_distance", "speed_kmh", "avg_rating")


def adjusted_driver_ratings(rides: DataFrame, penalty: float = 10) -> DataFrame:
    """Return each driver's raw mean rating and their rating adjusted for city effects.

    Customers rate more harshly in some cities, and small samples are noisy. `penalty` shrinks every
    driver and city towards the global mean, as if each had that many extra average rides. Only
    ratings from 1 to 5 with a non-null city are used.
    """
    rated = rides.filter("city IS NOT NULL AND rating BETWEEN 1 AND 5").selectExpr(
        "driver_id AS subject", "city AS context", "double(rating) AS rating"
    )
    totals = materialize(
        summarise(rated, ["subject", "context"], n="count(*)", total="sum(rating)")
    )
    mean = to_double_literal(
        summarise(totals, [], mean="coalesce(sum(total) / sum(n), 0)").first().mean
    )
    effects = fit_subject_effects(
        totals.withColumn("total", expr(f"total - n * {mean}")), penalty
    )
    return effects.selectExpr(
        "subject AS driver_id",
        "n AS n_rated",
        f"{mean} + total / n AS avg_rating",
        f"{mean} + effect AS adjusted_rating",
    )


def driver_clusters(rides: DataFrame, k: int = 4, min_rides: int = 5) -> DataFrame:
    """Segment drivers into `k` clusters by mean distance, speed and rating.

    Only plausible, rated rides are used, and drivers need at least `min_rides` of them. K-means is
    initialised from equal-sized buckets ordered by mean distance.
    """
    profiles = summarise(
        rides.filter("distance_km > 0 AND duration_min >= 1 AND rating IS NOT NULL"),
        ["driver_id"],
        n_rides="count(*)",
        avg_distance="double(avg(distance_km))",
        speed_kmh="round(60 * double(sum(distance_km)) / double(sum(duration_min)), 10)",
        avg_rating="double(avg(rating))",
    ).filter(col("n_rides") >= min_rides)
    ranked = with_running_totals(
        profiles.withColumn("drivers", lit(1)),
        ["drivers"],
        ["avg_distance", "driver_id"],
    )
    bucketed = ranked.selectExpr(
        *profiles.columns, f"(running_drivers - 1) * {k} DIV overall_drivers AS band"
    )
    return k_means(bucketed, CLUSTER_FEATURES, k, start="band")
