"""A classifier that predicts the probability of a ride receiving a low rating."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull, least, lit

from kerbside.functions.columns import alias_expressions
from kerbside.functions.numbers import to_double_literal
from kerbside.models.training import (
    is_held_out,
    load_pipeline,
    save_pipeline,
    join_factor_terms,
)
from kerbside.operators.columns import rename_columns, summarise
from kerbside.operators.joins import join_lookup
from kerbside.planning import fits_broadcast
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore

LOW_RATING_MODEL = "low_rating_model"
LOW_RATING_LEVELS = "low_rating_levels"
LOW_RATING_THRESHOLD = 3.5

# Predicted probabilities are clipped to stay at least this far from 0 and 1.
_MARGIN = 1e-6

_NUMERIC_INPUTS = {
    "_listed_rating": "average_rating",
    "_experience": "experience_years",
    "_age": "age",
    "_distance": "distance_km",
    "_duration": "duration_min",
    "_fare": "fare",
    "_speed": "try_divide(60 * double(distance_km), duration_min)",
    "_fare_per_km": "try_divide(double(fare), distance_km)",
    "_fare_per_min": "try_divide(double(fare), duration_min)",
}
_CATEGORY_INPUTS = {
    "_city": "city",
    "_promo_code": "promo_code",
    "_status": "active_status",
    "_weekend": "string(weekday(date) >= 5)",
    "_at_home": "string(city = driver_city)",
}

# Weight, in rides, of the prior that shrinks a category's low-rating rate towards the global rate.
_PRIOR_RIDES = 100
# The fit should stop on its convergence tolerance. Reaching this many iterations is an error.
_MAX_ITERATIONS = 1000


class RatingModel(NamedTuple):
    """Target encodings (`excess` low-rating rate per `factor` and `level`) and the pipeline."""

    levels: DataFrame
    pipeline: PipelineModel


def build_rating_examples(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Left join rides to drivers and add the `is_low` label, which is null for unrated rides."""
    driver_lookup = rename_columns(drivers, {"city": "driver_city"})
    joined = join_lookup(rides, driver_lookup, ["driver_id"], spread_by="ride_id")
    return joined.withColumn("is_low", expr(f"rating < {LOW_RATING_THRESHOLD}"))


def train_low_rating_model(examples: DataFrame) -> RatingModel:
    """Fit a logistic regression on the labelled rows from `build_rating_examples`.

    Categorical features are target-encoded as their low-rating rate minus the global rate. Numeric
    features are scaled by `_robust_scale_sql`. Unseen and missing values become 0. If the labels
    have only one class, the model predicts the global rate for every ride.
    """
    rated = examples.filter("is_low IS NOT NULL").withColumn(
        "label", expr("double(is_low)")
    )
    deciles = {
        name: f"percentile_approx(double({sql}), array(0.1, 0.5, 0.9))"
        for name, sql in _NUMERIC_INPUTS.items()
    }
    base_rate_sql = "coalesce(avg(label), 0.5)"
    stats = summarise(rated, [], n="count(*)", share=base_rate_sql, **deciles).first()
    base_rate = to_double_literal(stats.share)
    pairs = ", ".join(f"'{name}', {level}" for name, level in _CATEGORY_INPUTS.items())
    unpivoted = rated.selectExpr(
        "label", f"stack({len(_CATEGORY_INPUTS)}, {pairs}) AS (factor, level)"
    )
    excess_sql = f"(sum(label) - count(*) * {base_rate}) / (count(*) + {_PRIOR_RIDES})"
    non_null_levels = unpivoted.filter("level IS NOT NULL")
    levels = materialize(
        summarise(non_null_levels, ["factor", "level"], excess=excess_sql)
    )
    if not stats.n or stats.share in (0, 1):
        class_priors = {"_fine": f"1 - {base_rate}", "_low": base_rate}
        return RatingModel(
            levels, PipelineModel(_build_feature_stages(class_priors, "chances"))
        )

    features = {
        name: _robust_scale_sql(sql, stats[name])
        for name, sql in _NUMERIC_INPUTS.items()
    }
    features |= {name: f"coalesce({name}_excess, 0)" for name in _CATEGORY_INPUTS}
    # The penalty is equivalent to a fixed number of rides, so it weakens as the training set grows.
    regression = LogisticRegression(
        probabilityCol="chances", regParam=20 / stats.n, maxIter=_MAX_ITERATIONS
    )
    stages = [*_build_feature_stages(features, "features"), regression]
    pipeline = Pipeline(stages=stages).fit(_encode_categories(rated, levels))
    if pipeline.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the rating model did not converge in {_MAX_ITERATIONS} iterations"
        )
    return RatingModel(levels, pipeline)


def _robust_scale_sql(sql: str, deciles: list[float] | None) -> str:
    """Build SQL to centre a value on the training median and scale by half the interdecile range.

    The asinh applied afterwards is roughly linear for typical values and logarithmic in the tails.
    This keeps distinct values distinct while limiting the influence of outliers.
    """
    p10, median, p90 = deciles or (0, 0, 0)
    scale = to_double_literal((p90 - p10) / 2 or 1)
    scaled = f"((double({sql}) - {to_double_literal(median)}) / {scale})"
    # Spark's asinh loses all precision for large negative inputs.
    return f"coalesce(sign({scaled}) * asinh(abs({scaled})), 0)"


def _encode_categories(examples: DataFrame, levels: DataFrame) -> DataFrame:
    encodings = {
        name: levels.filter(col("factor") == name).selectExpr(
            "level", f"excess AS {name}_excess"
        )
        for name in _CATEGORY_INPUTS
    }
    return join_factor_terms(examples, _CATEGORY_INPUTS, encodings)


def _build_feature_stages(
    features: Mapping[str, str], output_col: str
) -> list[Transformer]:
    """Build the stages that compute features from SQL and assemble them into a vector."""
    columns = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol=output_col),
    ]


def score_low_ratings(model: RatingModel, examples: DataFrame) -> DataFrame:
    """Return each example's `ride_id`, `is_low` and predicted `probability` of a low rating."""
    probability = vector_to_array("chances")[1]
    clipped = least(greatest(probability, lit(_MARGIN)), lit(1 - _MARGIN))
    scored = model.pipeline.transform(_encode_categories(examples, model.levels))
    return scored.select("ride_id", "is_low", *alias_expressions(probability=clipped))


def load_model(store: TableStore) -> RatingModel:
    """Load the latest model saved by `train_and_score`, as of the store's version."""
    return RatingModel(
        store.read(LOW_RATING_LEVELS), load_pipeline(store, LOW_RATING_MODEL)
    )


def train_and_score(
    store: TableStore, rides: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Train and save the model, and score the held-out and the unrated rides."""
    examples = build_rating_examples(rides, drivers)
    if not fits_broadcast(drivers):
        examples = materialize(examples)
    model = train_low_rating_model(examples.filter(~is_held_out()))
    store.replace(LOW_RATING_LEVELS, model.levels)
    save_pipeline(store, LOW_RATING_MODEL, model.pipeline)
    return score_low_ratings(model, examples.filter(is_held_out() | isnull("is_low")))
