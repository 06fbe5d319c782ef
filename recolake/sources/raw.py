"""The input tables and their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from recolake.errors import MissingTableError
from recolake.sources import csv_files
from recolake.sources.files import Location

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating float, rated_at bigint",
    "links": "movie_id bigint, imdb_id string, tmdb_id string",
    "movies_metadata": csv_files.MOVIES_LAYOUT.text_schema,
    "csv_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, content string",
    "rating_feed": (
        "feed_id bigint, user_id bigint, movie_id bigint, rating float, rated_at bigint, "
        "arrived_at timestamp_ntz"
    ),
    "serving_requests": (
        "request_id bigint, requested_at timestamp_ntz, serve_mode string, user_id bigint, "
        "top_k int, genres array<string>, liked_ids array<bigint>"
    ),
    "word_vectors": "word string, weights array<float>",
}

# The three source tables that a lake is built from.
SOURCE_TABLES = ("ratings", "links", "movies_metadata")


class RawTables:
    """Reads the tables in an input folder, each stored as a `<name>.parquet` file or folder.

    Ratings, links and the catalog may be provided as `<name>.csv` instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location.of(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        uri = self.require(name).uri
        if self.is_csv(name):
            layout = csv_files.LAYOUTS_BY_FILE_NAME[f"{name}.csv"]
            records = csv_files.read_records(self.spark.read, uri, layout)
            return layout.typed(records).drop("file_id")
        return self.spark.read.schema(SCHEMAS[name]).parquet(uri)

    def __contains__(self, name: str) -> bool:
        return self.location(name).exists()

    def is_csv(self, name: str) -> bool:
        return self.location(name).uri.endswith(".csv")

    def sources(self) -> list[DataFrame]:
        """Return the ratings, links and catalog DataFrames, in that order."""
        return [self[name] for name in SOURCE_TABLES]

    def require(self, name: str) -> Location:
        """Return the table's location, or raise `MissingTableError` if it does not exist."""
        if name not in self:
            raise MissingTableError(
                f"The input table {self.location(name).uri} does not exist."
            )
        return self.location(name)

    def location(self, name: str) -> Location:
        parquet_path = self.folder / f"{name}.parquet"
        csv_path = self.folder / f"{name}.csv"
        if name in SOURCE_TABLES and not parquet_path.exists() and csv_path.exists():
            return csv_path
        return parquet_path
