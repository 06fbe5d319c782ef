"""Build the bronze tables, audit dropped rows, and merge in new ratings."""

from pyspark.sql import DataFrame, SparkSession

from recolake.plans.movies import audit_movies, parse_catalog_genres
from recolake.plans.ratings import audit_ratings
from recolake.sources.raw import RawTables
from recolake.stages import bronze
from recolake.stages.workspace import Workspace


def bronze_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw catalog into one typed row per movie and write the bronze table."""
    return Workspace(spark, data_dir).rebuild(bronze.bronze_movies)


def bronze_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's latest valid rating of each clean movie, keyed by catalog id."""
    return Workspace(spark, data_dir).rebuild(bronze.bronze_ratings)


def parse_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the genre names of every raw catalog row."""
    return parse_catalog_genres(RawTables(spark, data_dir)["movies_metadata"])


def movies_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw catalog rows written and those dropped by each cleaning rule."""
    return audit_movies(RawTables(spark, data_dir)["movies_metadata"])


def ratings_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ratings written and those dropped by each cleaning rule."""
    workspace = Workspace(spark, data_dir)
    movies = workspace.read(bronze.bronze_movies)
    return audit_ratings(workspace.raw["ratings"], workspace.raw["links"], movies)
