"""Ingest and parse the source CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from recolake.operators.joins import join_lookup
from recolake.plans.csv_profile import infer_column_types
from recolake.sources.csv_files import LINKS_LAYOUT, MOVIES_LAYOUT, RATINGS
from recolake.sources.lake import Lake
from recolake.sources.scratch import write_scratch
from recolake.stages import bronze
from recolake.stages.workspace import Workspace

log = logging.getLogger(__name__)


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source files unchanged to the landing zone and return one receipt per file."""
    workspace = Workspace(spark, data_dir)
    return workspace.lake.landing.land(workspace.raw["csv_files"])


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog files as string columns, dropping records without exactly 24 fields."""
    records = write_scratch(Workspace(spark, data_dir).delivered_records(MOVIES_LAYOUT))
    log.info("Read %d catalog records as %s", records.rows, MOVIES_LAYOUT.text_schema)
    return records.frame


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files as numeric columns; invalid values become null."""
    return RATINGS.typed(Workspace(spark, data_dir).delivered_records(RATINGS))


def read_links_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the link files, keeping the IMDb and TMDB IDs as strings."""
    return LINKS_LAYOUT.typed(
        Workspace(spark, data_dir).delivered_records(LINKS_LAYOUT)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file from a full scan."""
    source_files = Workspace(spark, data_dir).raw["csv_files"]
    landing = Lake(spark).landing
    landing.land(source_files)
    return infer_column_types(landing, source_files)


def bronze_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both bronze tables in a new lake from the CSV files and return ratings with titles."""
    lake = Lake(spark)
    lake.landing.land(Workspace(spark, data_dir).raw["csv_files"])
    workspace = Workspace(spark, lake.landing.as_input_folder(), lake)
    ratings, movies = workspace.read_all(bronze.bronze_ratings, bronze.bronze_movies)
    ratings_with_titles = join_lookup(
        ratings, movies.select("movie_id", "title"), "movie_id"
    )
    return ratings_with_titles.select(*ratings.columns, "title")
