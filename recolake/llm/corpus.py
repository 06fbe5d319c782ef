"""Helpers to read a corpus, build document keys and process text in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from recolake.limits import MEBIBYTE
from recolake.operators.arrow import arrow_schema
from recolake.operators.joins import broadcast_if_small
from recolake.operators.sizing import spread

TEXT_BATCH_BYTES = 2 * MEBIBYTE
DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few input files to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return spread(df) if len(df.inputFiles()) < parallelism else df


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build the `doc` struct, a join key that works even with null or duplicate ids."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text` as UTF-8 bytes."""
    return docs.select(document_key(), text_or_empty().cast("binary").alias("text"))


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and nest the original columns in `row` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the `doc` column of `excluded`."""
    excluded_keys = broadcast_if_small(excluded.select("doc"))
    return (
        pack_rows_with_key(docs).join(excluded_keys, "doc", "left_anti").select("row.*")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reads it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `batch_bytes` bytes of `text`, or a single longer text."""
    for batch in batches:
        end_offsets = np.cumsum(np.asarray(pc.binary_length(batch["text"])) + 1)
        if len(end_offsets):
            num_batches = -(-end_offsets[-1] // batch_bytes)
            split_points = np.searchsorted(
                end_offsets, np.arange(1, num_batches) * (end_offsets[-1] / num_batches)
            )
            bounds = np.unique([0, *split_points, len(batch)])
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Map each batch to columns matching `schema` using `func`. `text` must be non-null."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield pa.record_batch(func(batch), schema=output_schema)

    return repartition_if_small(df).mapInArrow(map_partition, schema)
