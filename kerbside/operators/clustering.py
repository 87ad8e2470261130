"""K-means initialised from a given cluster assignment.

MLlib's DataFrame k-means only supports randomised initialisation. Starting from a known assignment
makes the result reproducible, and never worse than that assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr, lit, struct

from kerbside.functions.columns import alias_expressions, quoted
from kerbside.functions.numbers import to_double_literal
from kerbside.operators.columns import summarise
from kerbside.sources.scratch import materialize

Centroids = list[list[float]]

# Relative tolerance below which a standard deviation or distance is treated as rounding error.
_NOISE_TOLERANCE = 1e-10


def k_means(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    start: str,
    tolerance: float = 0.005,
    max_iterations: int = 300,
) -> DataFrame:
    """Run k-means and replace `start`, the initial assignment to up to `k` groups, with `cluster`.

    Distances are Euclidean over standardised features; constant features are ignored. At most a
    `tolerance` fraction of the rows end up closer to another cluster's centroid than to their own.
    Clusters are numbered from 0, and all `k` are used if there are that many distinct points.
    """
    input_df = materialize(df)
    scaled_cols = [f"_z{index}" for index in range(len(features))]
    points = input_df.select(
        "*",
        *alias_expressions(
            **dict(zip(scaled_cols, _standardise_sql(input_df, features)))
        ),
    )
    mean_sql = f"array({', '.join(f'avg({column})' for column in scaled_cols)})"
    centroids = [
        row.mean for row in sorted(summarise(points, [start], mean=mean_sql).collect())
    ]
    if not centroids:
        return input_df.drop(start).withColumn("cluster", lit(0))

    previous_centroids = None
    for _ in range(max_iterations):
        assigned = _with_nearest_centroid(points, scaled_cols, centroids, "cluster")
        with_previous = _with_nearest_centroid(
            assigned, scaled_cols, previous_centroids or centroids, "_earlier"
        )
        clusters = summarise(
            with_previous,
            ["cluster"],
            mean=mean_sql,
            n="count(*)",
            moved="count_if(cluster != _earlier)",
        ).collect()
        if previous_centroids and sum(c.moved for c in clusters) <= tolerance * sum(
            c.n for c in clusters
        ):
            converged = _with_nearest_centroid(
                points, scaled_cols, previous_centroids, "cluster"
            )
            return converged.select(*input_df.drop(start).columns, "cluster")
        means = [cluster.mean for cluster in sorted(clusters)]
        extra_centroid = (
            _find_farthest_point(points, scaled_cols, means) if len(means) < k else None
        )
        # An iteration that dropped or added a cluster can't be used as the final result.
        previous_centroids = (
            centroids if len(means) == len(centroids) and not extra_centroid else None
        )
        centroids = [*means, extra_centroid] if extra_centroid else means
    raise ArithmeticError(f"the clusters did not settle in {max_iterations} passes")


def _standardise_sql(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Build SQL for each feature's z-score."""
    columns = [f"double({quoted(name)})" for name in features]
    moments = df.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}))" for c in columns)
    ).first()
    return [
        (
            f"({column} - {to_double_literal(mean)}) / {to_double_literal(stddev)}"
            if stddev and stddev > _NOISE_TOLERANCE * abs(mean)
            else "0D"
        )
        for column, (mean, stddev) in zip(columns, moments)
    ]


def _with_nearest_centroid(
    points: DataFrame, features: Sequence[str], centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the nearest centroid's index as `output_col` and its squared distance as `_gap`."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({column} - {to_double_literal(value)}, 2)"
            for column, value in zip(features, centroid)
        )
        for centroid in centroids
    )
    nearest = {
        output_col: expr("int(array_position(_gaps, array_min(_gaps))) - 1"),
        "_gap": array_min("_gaps"),
    }
    return points.withColumn("_gaps", expr(f"array({distances_sql})")).withColumns(
        nearest
    )


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on centroids."""
    assigned = _with_nearest_centroid(points, features, centroids, "cluster")
    squared_distance, *point = assigned.select(
        F.max(struct("_gap", *features))
    ).first()[0]
    return point if squared_distance > _NOISE_TOLERANCE**2 else None
