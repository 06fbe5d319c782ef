"""Tests that samples and evaluation pools are uniform and depend only on the input rows."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from recolake.functions.randomness import shuffle_positions
from recolake.plans import split
from recolake.queries import evaluation, splits
from recolake.stages.silver import silver_rating_split
from tests.brute_force import group_rows_by, group_movies_by_user
from tests.support import run_reference_sql, rows_of


def test_user_sample_is_uniform_and_deterministic(spark, sample_dir):
    active_users_df = splits.active_users(spark, sample_dir)
    users = rows_of(active_users_df)
    sample = set(rows_of(splits.sample_active_users(spark, sample_dir)))
    assert len(sample) == 400 and sample <= set(users)
    assert set(rows_of(split.sample_users(active_users_df.repartition(7)))) == sample
    assert rows_of(split.sample_users(active_users_df, 10_000)) == users
    for sorted_users in (users, sorted(users, key=lambda row: row[1])):
        quartiles = np.array_split([row in sample for row in sorted_users], 4)
        assert all(abs(quartile.sum() - 100) < 25 for quartile in quartiles)


def validate_pools(data_dir, pool):
    """Validate the pools and return each pooled user's negative samples and unrated movies."""
    rated = group_movies_by_user(run_reference_sql(data_dir, "bronze_ratings"))
    movies = set().union(*rated.values())
    positives = group_movies_by_user(run_reference_sql(data_dir, "liked_test_movies"))
    unrated = {
        user: movies - rated[user]
        for user in positives
        if len(movies - rated[user]) >= 99
    }
    assert group_movies_by_user(pool.where("is_positive")) == {
        user: positives[user] for user in unrated
    }
    negatives = group_movies_by_user(pool.where("not is_positive"))
    assert negatives.keys() == unrated.keys()
    assert all(
        len(negatives[user]) == 99 and negatives[user] <= unrated[user]
        for user in unrated
    )
    assert pool.count() == sum(99 + len(positives[user]) for user in unrated)
    return negatives, unrated


def generate_permutations(spark, num_groups, size):
    positions_df = spark.range(num_groups * size).select(
        "id",
        floor(col("id") / size).alias("owner"),
        (col("id") % size).alias("position"),
    )
    shuffled = (
        shuffle_positions(positions_df, "position", size, "owner")
        .toArrow()
        .sort_by("id")
    )
    return shuffled["position"].to_numpy().reshape(num_groups, size)


@pytest.mark.parametrize("size", [1, 2, 3, 15, 16, 17, 1000])
def test_shuffled_positions_are_a_permutation(spark, size):
    assert (np.sort(generate_permutations(spark, 20, size)) == np.arange(size)).all()


@pytest.mark.parametrize("size", [100, 120])
def test_shuffled_positions_are_drawn_independently(spark, size):
    trials, draws = 6000, 20
    samples = generate_permutations(spark, trials, size)[:, :draws]
    indicators = np.zeros((trials, size))
    np.put_along_axis(indicators, samples, 1, axis=1)
    cooccurrence = indicators.T @ indicators
    pair_prob = draws * (draws - 1) / (size * (size - 1))
    counts = np.array([cooccurrence[pair] for pair in combinations(range(size), 2)])
    z_scores = (counts - trials * pair_prob) / math.sqrt(
        trials * pair_prob * (1 - pair_prob)
    )
    assert np.abs(z_scores).max() < 5
