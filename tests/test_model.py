"""Tests for the ALS model against an independent fit and held-out ratings."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from recolake.plans.als import FactorModel, TrainingSet
from recolake.plans.split import chronological_split, compute_user_means
from recolake.queries import model, splits
from recolake.settings import AlsSettings
from recolake.stages import gold, silver
from recolake.stages.workspace import Workspace
from tests import brute_force
from tests.support import run_reference_sql, make_input_df, rows_of


@pytest.fixture(scope="module")
def factors(spark, sample_dir):
    return brute_force.Factors(Workspace(spark, sample_dir).read(gold.gold_als_model))


def get_split_rows(data_dir, split_name):
    rows = brute_force.group_rows_by(
        run_reference_sql(data_dir, "chronological_split"), "split_name"
    )[split_name]
    return [(row["user_id"], row["movie_id"], row["rating_norm"]) for row in rows]


def rmse(rows, factors):
    errors = [
        factors.users[u] @ factors.movies[m] - r
        for u, m, r in rows
        if m in factors.movies
    ]
    return math.sqrt(statistics.fmean(error**2 for error in errors))


def test_sampled_rmse_is_computed_on_test_sample(spark, sample_dir, factors):
    sample_df = splits.sample_test_ratings(spark, sample_dir)
    rows = rows_of(sample_df.select("user_id", "movie_id", "rating_norm"))
    metrics = model.als_sampled_errors(spark, sample_dir).first()
    assert (metrics.test_rows, metrics.rmse) == (
        len(rows),
        pytest.approx(rmse(rows, factors)),
    )


def test_top_movies_match_brute_force(spark, awkward_dir, either_plan):
    factors = brute_force.Factors(
        Workspace(spark, awkward_dir).read(gold.gold_als_model)
    )
    expected = [
        (user, rank, movie, pytest.approx(prediction))
        for user in sorted(factors.users)
        for rank, (movie, prediction) in enumerate(factors.best(user, 20), 1)
    ]
    assert rows_of(model.als_top_movies(spark, awkward_dir)) == expected


def test_predictions_are_independent_of_partitioning_and_plan(
    spark, awkward_dir, large_data_plans
):
    split_df, means_df, model_df = Workspace(spark, awkward_dir).read_all(
        silver.silver_rating_split, gold.gold_user_means, gold.gold_als_model
    )
    baseline = brute_force.Factors(model_df)
    refit = brute_force.Factors(
        TrainingSet(split_df.repartition(5), means_df).fit(AlsSettings())
    )
    pairs = [(user, movie) for user in baseline.users for movie in baseline.movies]
    assert (
        max(abs(baseline.predict(*pair) - refit.predict(*pair)) for pair in pairs)
        < 0.001
    )


def test_skewed_ratings_produce_same_model_under_both_plans(spark, request):
    rng = np.random.default_rng(0)
    pairs = {(0, n) for n in range(400)} | {(n, 0) for n in range(400)}
    pairs |= set(map(tuple, rng.integers(400, size=(400, 2)).tolist()))
    rows = [(*pair, int(rng.integers(1, 11)) / 2, 0) for pair in sorted(pairs)]
    ratings = make_input_df(spark, "ratings", rows)

    def fit_factors():
        training_set = TrainingSet(
            chronological_split(ratings), compute_user_means(ratings)
        )
        return brute_force.Factors(training_set.fit(AlsSettings()))

    baseline = fit_factors()
    request.getfixturevalue("large_data_plans")
    refit = fit_factors()
    known_pairs = [pair for pair in pairs if pair[1] in baseline.movies]
    assert (
        max(abs(baseline.predict(*pair) - refit.predict(*pair)) for pair in known_pairs)
        < 0.001
    )


def test_prediction_is_null_for_unknown_users_and_movies(spark):
    model_df = spark.createDataFrame(
        [("user", 1, 3.0, [1.0, 2.0]), ("movie", 1, None, [0.5, 0.25])],
        "side string, entity_id bigint, user_mean double, factors array<float>",
    )
    pairs_df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 1)], "user_id bigint, movie_id bigint"
    )
    expected = [(1, 1, 3.0, 4.0), (1, 2, 3.0, None), (2, 1, None, None)]
    assert rows_of(FactorModel(model_df).predict(pairs_df)) == expected


@pytest.mark.parametrize("drop_unknown", [False, True])
def test_large_model_predicts_without_shuffling_factors(
    spark, request, capsys, drop_unknown
):
    vectors = np.random.default_rng(0).normal(size=(201, 50)).tolist()
    rows = [("user", n, n / 50, vectors[n]) for n in range(200)] + [
        ("movie", 1, None, vectors[-1])
    ]
    schema = "side string, entity_id bigint, user_mean double, factors array<float>"
    factor_model = FactorModel(spark.createDataFrame(rows, schema))
    pairs = [
        (user, movie) for user in [None, 7, *range(205)] for movie in [None, *range(8)]
    ]
    pairs_df = spark.createDataFrame(pairs, "user_id int, movie_id bigint")
    expected = Counter(factor_model.predict(pairs_df, drop_unknown).collect())

    request.getfixturevalue("large_data_plans")
    predictions_df = factor_model.predict(pairs_df, drop_unknown)
    predictions_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "factors" not in plan
    assert Counter(predictions_df.collect()) == expected
