"""Load rating files into a raw table as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from recolake.plans.ratings import is_valid_rating
from recolake.sources.csv_files import RATINGS
from recolake.sources.files import Location
from recolake.sources.lake import Lake
from recolake.sources.raw import SCHEMAS
from recolake.streaming.runs import start


def ingest_landed_ratings(
    lake: Lake, files_per_batch: int, every: str | None = None
) -> StreamingQuery:
    """Append the records of each landed rating file exactly once, using Spark's file sink."""
    records_df = RATINGS.typed(lake.landing.watch(RATINGS, files_per_batch))
    writer = records_df.writeStream.format("parquet").option(
        "path", _get_raw_location(lake).uri
    )
    return start(writer, lake, "landed_ratings", every)


def loaded_ratings(lake: Lake) -> DataFrame:
    """Read the raw table, which holds every ingested record with its `file_id`."""
    reader = lake.spark.read.schema(f"file_id bigint, {SCHEMAS['ratings']}")
    return reader.parquet(_get_raw_location(lake).uri)


def summarize_loaded_files(loaded_df: DataFrame) -> DataFrame:
    """Return the record count, valid record count and latest rating time for each loaded file."""
    return loaded_df.groupBy("file_id").agg(
        count("*").alias("record_count"),
        count_if(is_valid_rating()).alias("valid_count"),
        F.max("rated_at").alias("last_rated_at"),
    )


def _get_raw_location(lake: Lake) -> Location:
    return lake.root / "landing/loaded_ratings"
