"""Split the cleaned ratings into training and test sets, and select user and movie subsets."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans import split
from recolake.stages.bronze import bronze_ratings
from recolake.stages.gold import gold_user_means
from recolake.stages.silver import silver_rating_split
from recolake.stages.workspace import Workspace


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's mean rating, used to mean-centre the model input."""
    return Workspace(spark, data_dir).rebuild(gold_user_means)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's earliest 80% of ratings as training rows and the rest as test rows."""
    return Workspace(spark, data_dir).rebuild(silver_rating_split)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who rated at least five movies."""
    return split.get_active_users(Workspace(spark, data_dir).read(bronze_ratings))


def sample_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 400 active users for a trial run."""
    return split.sample_users(active_users(spark, data_dir))


def sample_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 20% sample of the test set for a quick evaluation."""
    return split.sample_test_rows(Workspace(spark, data_dir).read(silver_rating_split))


def seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each active user rated in the training set."""
    return split.seen_movies(Workspace(spark, data_dir).read(silver_rating_split))


def seed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's 20 top-rated training movies as seeds for content-based search."""
    workspace = Workspace(spark, data_dir)
    split_df = workspace.read(silver_rating_split)
    return split.seed_movies(split_df, workspace.settings.blend.seed_limit)


def liked_test_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three liked held-out movies per active user."""
    return split.liked_test_movies(Workspace(spark, data_dir).read(silver_rating_split))


def normalize_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each user's ratings to the [0, 1] range used for score blending."""
    ratings = Workspace(spark, data_dir).read(bronze_ratings)
    return split.normalize_scores_per_user(
        ratings.select("user_id", "movie_id", "rating"), "rating"
    )
