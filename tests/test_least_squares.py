"""Tests that large-scale training matches Spark's ALS model while avoiding its shuffles."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from recolake.operators import least_squares
from recolake.operators.arrow import matrix_to_list_column
from recolake.plans import als
from recolake.plans.als import TrainingSet
from recolake.plans.split import chronological_split, compute_user_means
from recolake.settings import AlsSettings
from recolake.sources.scratch import materialize
from tests.support import make_input_df, rows_of

SETTINGS = AlsSettings(rank=6, iterations=3)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def training(spark):
    """Return a train/test split and user means.

    The ratings are skewed towards one user and one movie, with fewer movies than users.
    """
    rng = np.random.default_rng(0)
    pairs = {(0, n) for n in range(60)} | {(n, 0) for n in range(150)}
    pairs |= set(map(tuple, rng.integers([150, 60], size=(800, 2)).tolist()))
    rows = [
        (user << 40, movie, int(rng.integers(1, 11)) / 2, 0)
        for user, movie in sorted(pairs)
    ]
    ratings_df = make_input_df(spark, "ratings", rows)
    return materialize(chronological_split(ratings_df)), materialize(
        compute_user_means(ratings_df)
    )


@pytest.mark.parametrize("held_ratings", [0, 12, 1000])
def test_large_data_plan_matches_spark_als_without_running_its_iterations(
    training, request, monkeypatch, held_ratings
):
    expected = rows_of(TrainingSet(*training).fit(SETTINGS))
    max_iters, fit = [], ALS.fit

    def spy_fit(estimator, df):
        max_iters.append(estimator.getMaxIter())
        return fit(estimator, df)

    request.getfixturevalue("large_data_plans")
    monkeypatch.setattr(ALS, "fit", spy_fit)
    monkeypatch.setattr(least_squares, "HELD_RATINGS", held_ratings)
    actual = rows_of(TrainingSet(*training).fit(SETTINGS))
    assert max_iters == [0]
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [r[-1] for r in actual], [r[-1] for r in expected], atol=1e-5
    )


@pytest.mark.parametrize("held_ratings", [0, 12, 1000])
def test_block_sums_squared_errors_for_light_and_heavy_users(monkeypatch, held_ratings):
    monkeypatch.setattr(least_squares, "HELD_RATINGS", held_ratings)
    rng = np.random.default_rng(0)
    users = rng.integers(25, size=300)
    movies = rng.integers(40, size=300)
    ratings = rng.random(300)
    user_factors = rng.random((25, 6))
    movie_factors = rng.random((40, 6))
    block = least_squares._build_block(users, movies, ratings)
    errors = (user_factors[users] * movie_factors[movies]).sum(axis=1) - ratings
    total = least_squares._sum_squared_errors(
        block, user_factors, np.split(movie_factors, 4), 10
    )
    assert total == pytest.approx(errors @ errors)


def test_factor_lookup_does_not_copy_full_matrix(tmp_path):
    factors = np.random.default_rng(0).random((50_000, 50), np.float32)
    file = tmp_path / "factors"
    factors.tofile(file)
    selected, peak = measure_peak_memory(
        lambda: least_squares._load_factors(f"file:{file}", 50)[[7, 49_999]]
    )
    np.testing.assert_array_equal(selected, factors[[7, 49_999]])
    assert peak < factors.nbytes / 10


def test_prediction_upcasts_only_factors_for_requested_pairs():
    factors = np.random.default_rng(0).random((50_000, 50), np.float32)
    ids = np.arange(50_000)
    factor_table = pa.table(
        {
            "entity_id": ids,
            "user_mean": ids / 2,
            "factors": matrix_to_list_column(factors),
        }
    )
    pairs = pa.table({"user_id": [4, 4], "movie_id": [9, -1]})
    predictions, peak = measure_peak_memory(
        lambda: als._predict_pairs(
            pairs, factor_table, factor_table, drop_unknown=False
        )
    )
    dot_product = (factors[4].astype(float) * factors[9]).cumsum()[-1]
    assert predictions["predicted_rating"].to_pylist() == [dot_product + 2, None]
    assert peak < factors.nbytes / 10
