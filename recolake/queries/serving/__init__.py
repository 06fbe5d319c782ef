"""Serve logged requests and populate the UI's result lists and pickers."""

from pyspark.sql import DataFrame, SparkSession

from recolake.operators.frames import union_with_label
from recolake.plans import serving
from recolake.plans.live_popularity import LiveColdStart, build_popularity_history
from recolake.stages.bronze import bronze_movies, bronze_ratings
from recolake.stages.gold import gold_als_model, gold_hybrid_recommendations
from recolake.stages.workspace import Stage, Workspace


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most recent ratings with movie metadata."""
    return serving.get_user_history(
        *Workspace(spark, data_dir).read_all(bronze_ratings, bronze_movies)
    )


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated movie's popularity from its mean rating and rating count."""
    ratings, movies = Workspace(spark, data_dir).read_all(bronze_ratings, bronze_movies)
    return serving.compute_movie_popularity(ratings, movies)


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cleaned movie for display in result lists."""
    return serving.movie_cards(Workspace(spark, data_dir).read(bronze_movies))


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users, ordered by ID, for the user picker."""
    return serving.build_user_directory(Workspace(spark, data_dir).read(bronze_ratings))


def hybrid_user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users with stored hybrid recommendations, ordered by ID, for the hybrid-mode picker."""
    return serving.get_users_with_recommendations(
        Workspace(spark, data_dir).read(gold_hybrid_recommendations)
    )


def catalog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unique label per cleaned movie, ordered by title, for the liked-movies picker."""
    return serving.build_movie_labels(Workspace(spark, data_dir).read(bronze_movies))


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned catalog's distinct genres, sorted, for the genre picker."""
    return serving.get_distinct_genres(Workspace(spark, data_dir).read(bronze_movies))


def _prepare_workspace(
    spark: SparkSession, data_dir: str, required_stage: Stage
) -> Workspace:
    workspace = Workspace(spark, data_dir)
    workspace.build([required_stage])
    return workspace
