"""Partition rows into size-bounded blocks and process each block in a Python task."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from recolake.limits import BLOCK_BYTES
from recolake.operators.arrow import arrow_schema

BLOCK_COLUMN = "_block"
MAX_PARTITIONS = 16_384
MIN_BLOCK_ROWS = 128

_RUNS_PER_BATCH = 32


def estimate_num_blocks(
    spark: SparkSession, num_rows: int, row_bytes: int, cores: int | None = None
) -> int:
    """Estimate the number of blocks needed to keep each within the size limit.

    The count is rounded up to a multiple of `cores` (default: all cores) if there are enough rows.
    """
    cores = cores or spark.sparkContext.defaultParallelism
    min_blocks = max(
        1, min(num_rows, math.ceil(num_rows * row_bytes / BLOCK_BYTES.of(spark)))
    )
    rounded_blocks = cores * math.ceil(min_blocks / cores)
    return max(min_blocks, min(rounded_blocks, num_rows // MIN_BLOCK_ROWS))


def hash_to_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash a unique `key` to a block ID, distributing rows evenly across blocks."""
    return pmod(xxhash64(key), num_blocks).cast("int")


def replicate_to_blocks(
    block_keys_df: DataFrame, lookup_df: DataFrame, key: str, num_blocks: int
) -> DataFrame:
    """Join `lookup_df` to `block_keys_df`, which has one row per block and key.

    Even a hot lookup row is replicated only once per block. The partition count is based on the
    number of blocks because the join output is much larger than its input.
    """
    num_partitions = min(num_blocks, MAX_PARTITIONS)
    build_df = block_keys_df.repartition(num_partitions, key).hint("shuffle_hash")
    return lookup_df.repartition(num_partitions, key).join(build_df, key)


def apply_to_blocks(
    left: DataFrame,
    right: DataFrame,
    partitions: int,
    task: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both DataFrames by `BLOCK_COLUMN` and apply `task` to each block.

    Blocks are assigned to partitions round-robin. They are compute-bound, so hash collisions and
    adaptive coalescing must not place several on one core while other cores are idle.
    """

    def group_by_block(df: DataFrame) -> GroupedData:
        # Re-alias the columns, or `cogroup` confuses them when both sides share a lineage.
        aliased_df = df.repartitionById(
            min(partitions, MAX_PARTITIONS), BLOCK_COLUMN
        ).toDF(*df.columns)
        return aliased_df.groupBy(BLOCK_COLUMN)

    cogrouped = group_by_block(left).cogroup(group_by_block(right))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: task(left_table, right_table), schema
    )


def flat_map_batches(
    df: DataFrame, task: Callable[[pa.Table], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `task` over each Arrow batch, streaming the output in small batches.

    `task` yields runs of rows. Each run is a tuple with one entry per column: either an array or
    a scalar that is repeated for the whole run.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run for batch in batches for run in task(pa.Table.from_batches([batch]))
        )
        while chunk := [
            np.broadcast_arrays(*run) for run in islice(runs, _RUNS_PER_BATCH)
        ]:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*chunk)], schema=output_schema
            )

    return df.mapInArrow(process_batches, schema)
