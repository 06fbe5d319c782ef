"""Bucket a large table by key so that selective lookups read only a few files."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from recolake.limits import TASK_ROWS
from recolake.operators.sizing import find_hot_keys, with_salt_counts

BUCKET_COLUMN = "bucket"
# Bucket capacity, as a multiple of the hot-key row threshold.
BUCKET_TASKS = 16

Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


def hash_to_bucket(value: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(value), lit(num_buckets)).cast("int")


class BucketLayout:
    """Layout for up to `rows` rows, bucketed by the first column of a two-column `key`.

    Bucket count and size both grow with the square root of the row count until buckets reach
    capacity. Each task writes one bucket as a single file. Hot keys are salted across several tasks
    by the second key column, and each of those tasks adds a file to the hot key's bucket.
    """

    def __init__(self, spark: SparkSession, key: Sequence[str], rows: int):
        self.key = key
        self.rows = rows
        self._tasks = max(1, rows) / TASK_ROWS.of(spark)
        self.count = math.ceil(
            max(math.sqrt(self._tasks * BUCKET_TASKS), self._tasks / BUCKET_TASKS)
        )

    def arrange(self, df: DataFrame, reduce_fn: Reduction | None = None) -> DataFrame:
        """Add `BUCKET_COLUMN`, then repartition and sort the rows for writing in one shuffle.

        The optional `reduce_fn` aggregates rows by key and by the extra columns passed to it. It
        reuses the same shuffle and sort, and also pre-aggregates hot keys before the shuffle.
        """
        bucket_key, secondary_key = self.key
        task_id = hash_to_bucket(col(bucket_key), self.count)
        hot_keys_df = find_hot_keys(df, bucket_key)
        if hot_keys_df is not None:
            df = with_salt_counts(df, bucket_key, hot_keys_df)
            is_hot = col("_pieces") > 1
            if reduce_fn:
                df = df.where(~is_hot).unionByName(
                    reduce_fn(df.where(is_hot), ["_pieces"])
                )
            num_salts = ceil((col("_pieces") - 1) * self.count / self._tasks) + 1
            task_id = (task_id + pmod(xxhash64(secondary_key), num_salts)).cast(
                "int"
            ) % self.count
        bucketed_df = df.withColumns(
            {
                BUCKET_COLUMN: hash_to_bucket(col(bucket_key), self.count),
                "_task": task_id,
            }
        )
        partitioned_df = bucketed_df.drop("_pieces").repartitionById(
            self.count, "_task"
        )
        if reduce_fn:
            partitioned_df = reduce_fn(partitioned_df, [BUCKET_COLUMN, "_task"])
        return partitioned_df.sortWithinPartitions(
            BUCKET_COLUMN, "_task", *self.key
        ).drop("_task")
