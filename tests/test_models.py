"""Test models against closed-form solutions, optimality conditions and held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from kerbside.models import drivers, fares, ratings
from kerbside.models.training import is_held_out
from kerbside.operators.clustering import k_means
from kerbside.operators.crossed_effects import DENSE_LIMIT, fit_subject_effects
from kerbside.operators.robust import huber_fit
from kerbside.queries import statistics
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.datasets import (
    create_df,
    create_input_df,
    make_staged_driver,
    make_staged_ride,
    write_tables,
)

PRICED_RIDES_SQL = """SELECT ride_id, 1.0::DOUBLE AS one, distance_km::DOUBLE AS km,
    duration_min::DOUBLE AS minutes, fare::DOUBLE AS usd
    FROM rides_staged WHERE km + minutes + usd IS NOT NULL"""


@pytest.mark.parametrize("job", ["robust_fare_fit"])
def test_robust_fare_fit_minimizes_huber_loss(outcome):
    rides = run_sql(outcome.data_dir, PRICED_RIDES_SQL).to_pandas()
    (fit,) = outcome.rows()
    if rides.empty:
        assert fit == (0, None, None, None, None)
        return
    features = rides[["one", "km", "minutes"]].to_numpy()
    residuals = rides.usd.to_numpy() - features @ fit[1:4]
    losses = np.where(abs(residuals) <= 2, residuals**2 / 2, 2 * abs(residuals) - 2)
    assert (fit.n, fit.mean_loss) == (
        len(rides),
        pytest.approx(losses.mean(), rel=1e-9),
    )

    # The loss is convex, so a local minimum is also a global minimum.
    for perturbation in np.random.default_rng(0).normal(scale=1e-4, size=(50, 3)):
        perturbed = residuals - features @ perturbation
        loss_deltas = (
            np.where(abs(perturbed) <= 2, perturbed**2 / 2, 2 * abs(perturbed) - 2)
            - losses
        )
        assert loss_deltas.mean() >= -1e-13 * losses.mean()


def test_huber_fit_handles_outliers_and_collinear_features(spark):
    rows = [(x, 2.0 * x, 5.0, 3 + 4.0 * x) for x in range(200)]
    rows += [(50.0, 100.0, 5.0, 1e9), (50.0, 100.0, 5.0, -1e9), (1.0, None, 5.0, 0.0)]
    points = create_df(spark, rows, a="double", b="double", c="double", y="double")
    fit = huber_fit(points, ["a", "b", "c"], "y", threshold=2)
    assert fit.n == 202
    assert np.dot(fit.coefficients, [1, 10, 20, 5]) == pytest.approx(43)


def test_huber_fit_converges_with_few_inliers(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 50, 400)
    y = 3 + 2 * x + 300 * rng.standard_cauchy(400)
    fit = huber_fit(
        create_df(spark, zip(x, y), x="double", y="double"), ["x"], "y", threshold=2
    )
    clipped_residuals = np.clip(
        y - fit.coefficients[0] - fit.coefficients[1] * x, -2, 2
    )
    assert (clipped_residuals.mean(), (clipped_residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-7
    )


def compute_ridge_effects(subjects, contexts, values, penalty):
    """Compute subject effects by solving ridge regression on the full design matrix."""
    subject_dummies = pd.get_dummies(subjects, dtype=float)
    design = np.hstack([subject_dummies, pd.get_dummies(contexts, dtype=float)])
    regularized_gram = design.T @ design + penalty * np.eye(design.shape[1])
    return dict(
        zip(
            subject_dummies.columns,
            np.linalg.solve(regularized_gram, design.T @ values),
        )
    )


@pytest.mark.parametrize("job", ["adjusted_driver_ratings"])
def test_adjusted_ratings_match_closed_form_solution(outcome):
    rides = run_sql(
        outcome.data_dir,
        """SELECT driver_id, city, rating::DOUBLE AS stars FROM rides_staged
           WHERE city IS NOT NULL AND rating BETWEEN 1 AND 5""",
    ).to_pandas()
    mean = rides.stars.mean()
    effects = compute_ridge_effects(rides.driver_id, rides.city, rides.stars - mean, 10)
    assert_rows(
        outcome.table,
        [
            (
                driver_id,
                len(driver_ratings),
                driver_ratings.mean(),
                mean + effects[driver_id],
            )
            for driver_id, driver_ratings in rides.groupby("driver_id").stars
        ],
    )


def test_subject_effects_are_solved_iteratively_above_dense_limit(spark):
    rng = np.random.default_rng(2)
    samples = pd.DataFrame(
        {"subject": rng.integers(60, size=900), "context": rng.zipf(1.5, 900)}
    )
    samples["value"] = rng.normal(size=900) + samples.subject % 3 - samples.context % 2
    aggregated = (
        samples.groupby(["subject", "context"]).value.agg(["size", "sum"]).reset_index()
    )
    schema = {
        "subject": "bigint",
        "context": "bigint",
        "n": "bigint",
        "total": "double",
    }
    totals_df = create_df(spark, aggregated.itertuples(index=False), **schema)

    actual = dict(
        fit_subject_effects(totals_df, 10, dense_limit=5)
        .select("subject", "effect")
        .collect()
    )
    expected = compute_ridge_effects(
        samples.subject, samples.context, samples.value, 10
    )
    assert actual == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("n_cities", [DENSE_LIMIT, DENSE_LIMIT + 1])
def test_adjusted_ratings_are_correct_at_and_above_dense_limit(
    spark, tmp_path, n_cities
):
    rng = np.random.default_rng(3)
    samples = pd.DataFrame(
        {"driver": rng.integers(40, size=1500), "city": np.arange(1500) % n_cities}
    )
    samples["stars"] = rng.integers(1, 4, 1500) + samples.driver % 2 + samples.city % 2
    rides = [
        make_staged_ride(n, d, f"town {c}", rating=r)
        for n, d, c, r in samples.itertuples()
    ]
    data_dir = write_tables(tmp_path, {"rides_staged": rides})
    actual = statistics.adjusted_driver_ratings(spark, data_dir)
    mean = samples.stars.mean()
    effects = compute_ridge_effects(
        samples.driver, samples.city, samples.stars - mean, 10
    )
    expected = [(driver, mean + effect) for driver, effect in effects.items()]
    assert_rows(actual.select("driver_id", "adjusted_rating"), expected)


@pytest.mark.parametrize("job", ["driver_clusters"])
def test_clusters_converge_and_outperform_distance_quartiles(outcome):
    actual = outcome.table
    expected_profiles = run_sql(
        outcome.data_dir,
        """SELECT driver_id, count(*) AS n_rides, avg(distance_km) AS avg_distance,
               60 * sum(distance_km) / sum(duration_min) AS speed_kmh, avg(rating) AS avg_rating
           FROM rides_staged WHERE distance_km > 0 AND duration_min >= 1 AND rating IS NOT NULL
           GROUP BY driver_id HAVING count(*) >= 5""",
    )
    assert_same_table(actual.drop("cluster"), expected_profiles)
    if not actual.num_rows:
        return

    profiles = actual.to_pandas().sort_values(["avg_distance", "driver_id"])
    features = profiles[list(drivers.CLUSTER_FEATURES)]
    points = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(profiles.cluster).mean()
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest == profiles.cluster).mean() >= 0.98
    assert compute_inertia(profiles.cluster) <= compute_inertia(
        np.arange(len(profiles)) * 4 // len(profiles)
    )


@pytest.mark.parametrize(
    ("values", "n_used"), [([0] * 20 + [1, 2, 3], 4), ([0.1] * 9 + [7], 2)]
)
def test_k_means_has_no_empty_clusters_given_enough_distinct_points(
    spark, values, n_used
):
    rows = [
        (value, 4.1, index * 4 // len(values)) for index, value in enumerate(values)
    ]
    points = create_df(spark, rows, x="double", constant="double", band="bigint")
    clusters = (
        k_means(points, ["x", "constant"], 4, "band").select("x", "cluster").distinct()
    )
    assert sorted(row.cluster for row in clusters.collect()) == list(range(n_used))


@pytest.mark.parametrize("job", ["fare_model"])
def test_fare_model_outperforms_ordinary_least_squares(outcome):
    rides = run_sql(outcome.data_dir, PRICED_RIDES_SQL).to_pandas()
    training = rides[rides.ride_id % 5 != 0]
    held_out = rides[rides.ride_id % 5 == 0]
    predictions = outcome.table.to_pandas()
    assert sorted(predictions.ride_id) == sorted(held_out.ride_id)
    assert np.isfinite(predictions.predicted_fare).all()
    if predictions.empty:
        return
    feature_cols = ["one", "km", "minutes"]
    ols_predictions = (
        held_out[feature_cols]
        @ np.linalg.lstsq(training[feature_cols], training.usd)[0]
    )
    mae = abs(predictions.predicted_fare - predictions.fare.astype(float)).mean()
    assert mae <= abs(ols_predictions - held_out.usd).mean()


def generate_multi_city_rides(spark, n_cities, rides_per_city, fare="20", rating="4"):
    """Generate staged rides. `fare` and `rating` are SQL expressions over `town`, `km` and `minutes`."""
    base_df = spark.range(n_cities * rides_per_city, numPartitions=4).selectExpr(
        "id",
        f"id DIV {rides_per_city} AS town",
        "1 + id * 7 % 31 AS km",
        "3 + id * 11 % 59 AS minutes",
    )
    return base_df.selectExpr(
        "id AS ride_id",
        "id % 2 AS driver_id",
        "'town ' || town AS city",
        "DATE '2024-03-05' AS date",
        "km AS distance_km",
        "minutes AS duration_min",
        f"{fare} AS fare",
        f"{rating} AS rating",
        "'NO_PROMO' AS promo_code",
    )


@pytest.mark.parametrize("n_cities", [100, 1000])
def test_fare_model_learns_per_city_pricing(spark, store, n_cities):
    fare_expr = (
        "1 + town % 7 + (0.5 + town % 11 / 5) * km + (0.1 + town % 13 / 30) * minutes"
    )
    predictions = fares.train_and_score(
        store, generate_multi_city_rides(spark, n_cities, 300, fare_expr)
    )
    by_city = predictions.groupBy(expr("ride_id DIV 300"))
    mae_by_city = by_city.agg(expr("avg(abs(fare - predicted_fare))"))
    assert max(row[1] for row in mae_by_city.collect()) < 0.1


def test_saved_fare_model_has_no_leakage_from_held_out_fares(
    spark, small_sample_dir, store
):
    rides_df = read_table(spark, small_sample_dir, "rides_staged")
    predictions = fares.train_and_score(store, rides_df).drop("fare")
    saved_model = TableStore(spark, store.root).read(fares.FARE_MODEL)
    rescored_df = fares.predict_fares(
        rides_df.join(predictions, "ride_id", "left_semi"), saved_model
    )
    assert_same_table(rescored_df.select(*predictions.columns), predictions)

    altered_df = rides_df.withColumn(
        "fare", when(is_held_out(), -col("fare")).otherwise(rides_df.fare)
    )
    assert_same_table(
        fares.train_and_score(store, altered_df).drop("fare"), predictions
    )


@pytest.mark.parametrize("job", ["low_rating_model"])
def test_rating_model_scores_all_held_out_and_unrated_rides(outcome):
    predictions = outcome.table
    expected_sql = """SELECT ride_id, rating < 3.5 AS is_low FROM rides_staged
        WHERE rating IS NULL OR ride_id % 5 = 0"""
    assert_same_table(
        predictions.drop("probability"), run_sql(outcome.data_dir, expected_sql)
    )
    assert all(
        0 < probability < 1 for probability in predictions["probability"].to_pylist()
    )


@pytest.mark.parametrize("folder", ["small_sample_dir", "sample_dir"])
def test_rating_model_outperforms_base_rate(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = (
        statistics.low_rating_model(spark, data_dir)
        .where("is_low IS NOT NULL")
        .toPandas()
    )
    base_rate = run_sql(
        data_dir,
        "SELECT avg((rating < 3.5)::INT) FROM rides_staged WHERE ride_id % 5 <> 0",
    )[0][0].as_py()

    def log_loss(probabilities):
        return -np.log(
            np.where(predictions.is_low, probabilities, 1 - probabilities)
        ).mean()

    assert log_loss(predictions.probability) < 0.95 * log_loss(base_rate)
    assert (
        predictions.probability[predictions.is_low].mean()
        > predictions.probability[~predictions.is_low].mean()
    )


def test_saved_rating_model_has_no_leakage_from_held_out_ratings(
    spark, small_sample_dir, store
):
    rides_df = read_table(spark, small_sample_dir, "rides_staged")
    drivers_df = read_table(spark, small_sample_dir, "drivers_staged")
    flipped_rating = when(is_held_out(), 6 - col("rating")).otherwise(rides_df.rating)
    predictions = ratings.train_and_score(store, rides_df, drivers_df).drop("is_low")
    ratings.train_and_score(
        store, rides_df.withColumn("rating", flipped_rating), drivers_df
    )

    saved_model = ratings.load_model(TableStore(spark, store.root))
    examples = ratings.build_rating_examples(
        rides_df.join(predictions, "ride_id", "left_semi"), drivers_df
    )
    assert_same_table(
        ratings.score_low_ratings(saved_model, examples).drop("is_low"), predictions
    )


def test_rating_model_distinguishes_cities_and_driver_ratings(spark, store):
    is_low = "pmod(xxhash64(id), 10) < 1 + 5 * (town % 2) + 3 * driver_id"
    rides_df = generate_multi_city_rides(spark, 300, 200, rating=f"if({is_low}, 1, 5)")
    drivers_df = create_input_df(
        spark, "drivers_staged", [make_staged_driver(0), make_staged_driver(1)]
    )
    drivers_df = drivers_df.withColumn("average_rating", 2 - col("driver_id"))
    predictions = ratings.train_and_score(store, rides_df, drivers_df).toPandas()
    risk = (
        predictions.groupby([predictions.ride_id // 200, predictions.ride_id % 2])
        .probability.mean()
        .unstack()
    )
    assert (risk[1::2].min() > risk[::2].max()).all()
    assert (risk[1] - risk[0]).mean() > 0.2


def test_rating_model_predicts_small_positive_probability_without_low_ratings(
    spark, store
):
    rides_df = create_input_df(
        spark, "rides_staged", [make_staged_ride(n, rating=5) for n in range(1, 6)]
    )
    drivers_df = create_input_df(spark, "drivers_staged", [make_staged_driver(1)])
    (prediction,) = ratings.train_and_score(store, rides_df, drivers_df).collect()
    assert 0 < prediction.probability < 1e-3
