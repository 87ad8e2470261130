"""Shared training utilities: the holdout split, categorical lookups and model persistence."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.columns import alias_expressions
from kerbside.operators.joins import count_hot_keys, join_lookup, get_stored_hot_keys
from kerbside.sources.store import TableStore

HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return the holdout predicate. Splitting by ride id keeps the split stable as data grows."""
    return expr(f"ride_id % {HOLD_OUT_EVERY} = 0")


def find_hot_levels(rides: DataFrame, factors: Mapping[str, str]) -> DataFrame:
    """Precompute each factor's hot keys for reuse across the joins of an iterative fit."""
    levels = rides.select(*alias_expressions(**factors))
    return rides.sparkSession.createDataFrame(
        count_hot_keys(levels, list(factors)).toArrow()
    )


def join_factor_terms(
    rides: DataFrame,
    factors: Mapping[str, str],
    terms: Mapping[str, DataFrame],
    hot_levels: DataFrame | None = None,
) -> DataFrame:
    """Left join each table in `terms` on its factor's `level`. Null or unseen levels get nulls.

    `factors` maps each factor to the SQL for a ride's level. Cities and promo codes are free text
    with unbounded cardinality, so the terms are kept in DataFrames.
    """
    joined = rides
    for factor, lookup in terms.items():
        left, keys = (
            df.withColumn("level", expr(factors[factor])) for df in (joined, rides)
        )
        hot_keys = (
            None if hot_levels is None else get_stored_hot_keys(hot_levels, factor)
        )
        joined = join_lookup(
            left, lookup, ["level"], spread_by="ride_id", keys_from=keys, hot=hot_keys
        )
    return joined.drop("level")


def save_pipeline(store: TableStore, name: str, pipeline: PipelineModel) -> None:
    """Save a new version of the named pipeline and commit it as current, keeping earlier ones."""
    model_dir = f"{name}/model-{uuid.uuid4().hex[:16]}"
    pipeline.save(f"{store.root}/{model_dir}")
    store.commit(**{name: model_dir})


def load_pipeline(store: TableStore, name: str) -> PipelineModel:
    """Load the named pipeline as of the store's version."""
    if name not in store.notes:
        raise LookupError(
            f"{store.root} has no model {name} in version {store.version}"
        )
    return PipelineModel.load(f"{store.root}/{store.notes[name]}")
