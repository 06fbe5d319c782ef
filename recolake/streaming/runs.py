"""Read input tables as streams, and start streaming queries that checkpoint to a lake."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recolake.limits import TASK_ROWS
from recolake.sources.lake import Lake
from recolake.sources.landing import MAX_FILE_AGE
from recolake.sources.raw import SCHEMAS, RawTables
from recolake.sources.scratch import brief_scratch

REPLAY_BATCHES = 3


def watch(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the existing and new Parquet files in a folder, using an input table's schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path)


def replay_as_stream(
    raw: RawTables, table_name: str, lake: Lake, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table in roughly `batches` micro-batches, to backfill a new lake.

    A table with enough Parquet files is read in place. Any other table is repartitioned and landed
    in the lake, only once, so that a resumed stream sees the same files.
    """
    df = raw[table_name]
    path = raw.location(table_name).uri
    num_files = len(df.inputFiles())
    if num_files < batches or not path.endswith(".parquet"):
        landing_table = lake[f"landing_replayed_{table_name}"]
        if landing_table.latest() is None:
            files_per_batch = df.count() // (batches * TASK_ROWS.of(raw.spark)) + 1
            landing_table.overwrite(
                landing_table.draft(df.repartition(batches * files_per_batch))
            )
        path = landing_table.folders_in_use()[0]
        num_files = len(landing_table.read().inputFiles())
    return watch(raw.spark, path, table_name, math.ceil(num_files / batches))


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with each batch and its ID, then cleans up scratch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with brief_scratch(stream_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a streaming query.

    `every` is the trigger interval. Without it, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=lake.stream_checkpoint(name)
    )
