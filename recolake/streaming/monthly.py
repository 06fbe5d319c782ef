"""Track the count and mean of raw ratings per calendar month."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recolake.plans.rating_stats import aggregate_ratings_by_month
from recolake.session import session_settings
from recolake.sources.lake import Lake
from recolake.streaming.runs import start

MONTHLY_TABLE = "live_monthly_ratings"
MONTHLY_SCHEMA = (
    "rating_year int, rating_month int, rating_count bigint, avg_rating double"
)

# There are fewer than 100,000 months up to the year 9999, and rows are partially aggregated before
# the shuffle, so the state is small at any scale. More partitions would only add checkpoint files.
_STATE_PARTITIONS = 2


def track_monthly_ratings(
    ratings_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Overwrite the monthly table with the running aggregates after each micro-batch."""
    table = lake[MONTHLY_TABLE]
    table.create_if_absent(MONTHLY_SCHEMA)

    def process_batch(monthly_df: DataFrame, _batch_id: int) -> None:
        table.overwrite(table.draft(monthly_df))

    writer = (
        aggregate_ratings_by_month(ratings_df)
        .writeStream.outputMode("complete")
        .foreachBatch(process_batch)
    )
    with session_settings(
        lake.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    ):
        return start(writer, lake, "monthly_ratings", every)
