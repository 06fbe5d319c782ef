"""Estimate DataFrame sizes to choose an execution strategy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from recolake.functions.randomness import SEED
from recolake.limits import BROADCAST_BYTES, TASK_ROWS
from recolake.sources.scratch import (
    ROW_COUNT_CACHE,
    Written,
    materialize,
    write_scratch,
)

# Only count rows when the on-disk input size is below the broadcast limit by this factor.
SMALL_FILE_MARGIN = 8
WORD_BYTES = 8

# Using more salt buckets than shuffle partitions would not distribute a key any further.
MAX_PIECES = 100_000
# Rows sampled per task's worth of rows when estimating key frequencies.
COUNT_ROWS_PER_TASK = 1000


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs are small in bytes and, regardless of compression, in row count.

    This bounds the DataFrame's row count as long as its plan does not multiply the input rows.
    """
    row_bytes = WORD_BYTES * max(1, len(df.columns))
    return _is_within_row_limit(df, BROADCAST_BYTES.of(df.sparkSession) // row_bytes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the broadcast limit.

    Strings and arrays can compress to almost nothing on disk, so they are always measured.
    """
    is_fixed_width = all(
        isinstance(f.dataType, NumericType | BooleanType) for f in df.schema
    )
    if is_fixed_width and is_small(df):
        return True
    return measure_size_bytes(df) < BROADCAST_BYTES.of(df.sparkSession)


def measure_size_bytes(df: DataFrame) -> int:
    """Return the total in-memory size of the rows in bytes."""
    return df.agg(F.sum(row_size(df))).first()[0] or 0


def row_size(df: DataFrame) -> Column:
    """Return an expression for each row's in-memory size in bytes."""
    return sum(
        _value_size_bytes(col(field.name), field.dataType) for field in df.schema
    )


def write_scratch_with_row_size(df: DataFrame, **measures: Column) -> Written:
    """Call `write_scratch` and record the mean row size as the `row_bytes` metric."""
    mean_size = coalesce(ceil(avg(row_size(df))), lit(0))
    return write_scratch(df, row_bytes=mean_size, **measures)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. A small one is cheaper to recompute."""
    return df if is_small(df) else materialize(df)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    spark = df.sparkSession
    if sum(map(_leaf_size_bytes, _get_plan_leaves(df))) < BROADCAST_BYTES.of(spark):
        return df.repartition(spark.sparkContext.defaultParallelism, *keys)
    return df


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the values of `key` with too many rows for one task, or None if there are none.

    The result has the value as `_hot_key` and its number of salt buckets as `_pieces`. If the hot
    keys would need more than `MAX_PIECES` buckets, each bucket takes more rows instead. All keys
    therefore share one bucket size, and the result is always small enough to broadcast.
    """
    task_rows = TASK_ROWS.of(df.sparkSession)
    if _is_within_row_limit(df, task_rows):
        return None
    # The counts only affect the choice of plan, so a sample is enough and keeps the shuffle small.
    samples_per_task = min(task_rows, COUNT_ROWS_PER_TASK)
    sampled_keys = df.select(col(key).alias("_hot_key")).sample(
        samples_per_task / task_rows, SEED
    )
    hot_keys = write_scratch(
        sampled_keys.groupBy("_hot_key").count().where(col("count") > samples_per_task),
        total=F.sum("count"),
    )
    if not hot_keys.rows:
        return None
    salt_count = ceil(
        col("count") / max(samples_per_task, hot_keys.metrics["total"] / MAX_PIECES)
    )
    return hot_keys.frame.select("_hot_key", salt_count.alias("_pieces")).where(
        col("_pieces") > 1
    )


def with_salt_counts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add the salt count `_pieces` from `find_hot_keys` to every row, defaulting to 1."""
    joined = df.join(broadcast(hot), col(key).eqNullSafe(col("_hot_key")), "left")
    return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop("_hot_key")


def _is_within_row_limit(df: DataFrame, limit: int) -> bool:
    spark = df.sparkSession
    leaves = _get_plan_leaves(df)
    if sum(map(_leaf_size_bytes, leaves)) * SMALL_FILE_MARGIN >= BROADCAST_BYTES.of(
        spark
    ):
        return False
    return sum(_rows(spark, leaf) for leaf in leaves) <= limit


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _leaf_size_bytes(leaf) -> int:
    return int(str(leaf.stats().sizeInBytes()))


def _rows(spark: SparkSession, leaf) -> int:
    """Return the row count of a plan leaf, estimated from its size if it is not file-based.

    Files that this process did not write are counted once and the count is cached.
    """
    if leaf.nodeName() != "LogicalRelation":
        return _leaf_size_bytes(leaf) // WORD_BYTES
    root_paths = leaf.relation().location().rootPaths().mkString(" ")
    cache_key = f"{root_paths} {_leaf_size_bytes(leaf)}"
    for cached_count in map(ROW_COUNT_CACHE.get, (root_paths, cache_key)):
        if cached_count is not None:
            return cached_count
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return ROW_COUNT_CACHE.note(
        cache_key, dataset_class.ofRows(spark._jsparkSession, leaf).count()
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _value_size_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value).cast("bigint") * WORD_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, element: acc
            + _value_size_bytes(element, data_type.elementType),
        )
    else:
        return lit(WORD_BYTES)
    return coalesce(payload_bytes, lit(0)).cast("bigint") + WORD_BYTES
