"""The rating predictor interface, two baseline predictors and error metrics."""

from dataclasses import dataclass
from itertools import repeat
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnotnull, sqrt, struct, when

from recolake.functions.numbers import safe_divide
from recolake.functions.scores import round_score
from recolake.operators.frames import expand_rows
from recolake.operators.joins import join_lookup
from recolake.operators.matching import RankingPlan
from recolake.operators.scored import ScoredIds
from recolake.plans.split import is_training


class Predictor(Protocol):
    """Predicts a user's rating of a movie as an offset from their mean rating."""

    def ranking(self, users: DataFrame, depth: int) -> RankingPlan:
        """Return a plan for each user's top `depth` movies, scored by predicted offset."""


@dataclass(frozen=True)
class MovieBias:
    """Baseline for the trained model that predicts the movie's bias for every user."""

    scores: DataFrame

    def ranking(self, users: DataFrame, depth: int) -> RankingPlan:
        top_movies = (
            self.scores.orderBy(desc("movie_bias"), "movie_id").limit(depth).toArrow()
        )
        global_ranking = ScoredIds(
            top_movies["movie_id"].to_numpy(), top_movies["movie_bias"].to_numpy()
        )
        return RankingPlan(users, lambda block: repeat(global_ranking, len(block)))


def compute_movie_biases(split: DataFrame) -> DataFrame:
    """Compute each movie's average offset from its raters' means on the training set."""
    return (
        split.where(is_training())
        .groupBy("movie_id")
        .agg(
            count("*").alias("train_count"),
            round_score(avg("rating_norm")).alias("movie_bias"),
        )
    )


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring nulls."""
    return sqrt(avg(error * error))


def error_aggregates(error: Column) -> dict[str, Column]:
    """Return test metric aggregates. A null `error` marks a row without a prediction."""
    return {
        "test_rows": count("*"),
        "evaluated_rows": count(error),
        "prediction_coverage": safe_divide(count(error), count("*")),
        "rmse": rmse(error),
        "mae": avg(F.abs(error)),
    }


def compute_baseline_errors(split: DataFrame, biases: DataFrame) -> DataFrame:
    """Evaluate the user-mean baseline, with and without movie bias, on the same test rows."""
    test = split.where(~is_training()).select("movie_id", "rating_norm")
    test_with_bias = join_lookup(
        test, biases.select("movie_id", "movie_bias"), "movie_id", "left"
    )
    errors = {
        "user_mean": when(isnotnull("movie_bias"), col("rating_norm")),
        "movie_bias": col("rating_norm") - col("movie_bias"),
    }
    metrics = test_with_bias.agg(
        *(
            struct(
                *(expr.alias(name) for name, expr in error_aggregates(error).items())
            ).alias(predictor)
            for predictor, error in errors.items()
        )
    )
    unpivoted = expand_rows(
        metrics, [{"predictor": name, "measures": col(name)} for name in errors]
    )
    return unpivoted.select("predictor", "measures.*")
