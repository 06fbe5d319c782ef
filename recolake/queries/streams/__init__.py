"""Run each streaming job by replaying a stored table in micro-batches into an isolated lake.

If `spark.recolake.lake` is set, each job's lake persists under it, so a stopped query can resume.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recolake.plans.ratings import build_clean_movie_id_mapping
from recolake.plans.serving import compute_movie_popularity
from recolake.session import session_settings
from recolake.sources.csv_files import RATINGS
from recolake.sources.lake import Lake
from recolake.stages.bronze import bronze_movies, bronze_ratings
from recolake.stages.workspace import Workspace
from recolake.streaming import answers, landed, monthly, ratings
from recolake.streaming.runs import REPLAY_BATCHES, replay_as_stream

# By default, Spark launches one task per file in a batch just to look up its size.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_landed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each source rating file exactly once and return a per-file load summary."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.side_lake("landed_ratings")
    file_count = lake.landing.land(workspace.raw["csv_files"], [RATINGS]).count()
    with session_settings(
        spark, {LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        landed.ingest_landed_ratings(
            lake, math.ceil(file_count / REPLAY_BATCHES) or 1
        ).awaitTermination()
    return landed.summarize_loaded_files(landed.loaded_ratings(lake))


def stream_bronze_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed into an initially empty table of cleaned ratings."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.side_lake("clean_ratings")
    _consume_rating_feed(workspace, lake)
    return lake[ratings.RATINGS_TABLE].read()


def stream_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie's rating count, mean rating and popularity as ratings are upserted."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.side_lake("movie_popularity")
    _consume_rating_feed(workspace, lake, ratings.MOVIE_POPULARITY)
    popularity = lake[ratings.MOVIE_POPULARITY.name].read()
    return popularity.select(
        "movie_id", "rating_count", "avg_rating", "popularity_score"
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's mean rating and activity, starting from bronze ratings."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.side_lake("user_profiles", bronze_ratings)
    _consume_rating_feed(workspace, lake, ratings.USER_PROFILES)
    profiles = lake[ratings.USER_PROFILES.name].read()
    return profiles.select(
        "user_id",
        col("rating_count").alias("interaction_count"),
        col("avg_rating").alias("user_mean"),
        "last_rated_at",
        "hybrid_eligible",
    )


def stream_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the count and mean of the raw ratings per calendar month."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.side_lake("monthly_ratings")
    monthly.track_monthly_ratings(
        replay_as_stream(workspace.raw, "ratings", lake), lake
    ).awaitTermination()
    return lake[monthly.MONTHLY_TABLE].read()


def stream_cold_start_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each cold-start request exactly once from a static popularity table."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.side_lake("cold_start_answers")
    popularity = compute_movie_popularity(
        *workspace.read_all(bronze_ratings, bronze_movies)
    )
    requests = replay_as_stream(workspace.raw, "serving_requests", lake)
    answers.start_cold_start_stream(requests, popularity, lake).awaitTermination()
    return lake[answers.RESPONSES_TABLE].read()


def _consume_rating_feed(
    workspace: Workspace, lake: Lake, *summaries: ratings.SummaryTable
) -> None:
    mapping = build_clean_movie_id_mapping(
        workspace.raw["links"], workspace.read(bronze_movies)
    )
    feed = replay_as_stream(workspace.raw, "rating_feed", lake)
    ratings.stream_rating_upserts(feed, mapping, lake, summaries).awaitTermination()
