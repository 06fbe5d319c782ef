"""Rank and number rows without sorting a large group in a single task.

Every `order` passed to these functions must uniquely order the rows within a group, unless tied
rows are interchangeable.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from recolake.operators.frames import create_small_dataframe
from recolake.operators.sizing import find_hot_keys, with_salt_counts
from recolake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_rows(df: DataFrame, order: SortOrder, limit: int, rank_col: str) -> DataFrame:
    """Return the first `limit` rows, numbered from 1. The limit is applied before the window."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, by: SortOrder, order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark limits each group within each partition before the shuffle, which keeps skewed groups
    cheap. That optimization only covers small limits, so it is applied explicitly for larger ones.
    """

    def limit_groups(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return rows.withColumn(rank_col, row_number).where(col(rank_col) <= limit)

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_groups(
            df.withColumn("_part", spark_partition_id()), *by, "_part"
        ).drop("_part")
    return limit_groups(df, *by)


def first_per_group(df: DataFrame, by: SortOrder, order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, by, order, 1, "_rank").drop("_rank")


class RangePartitionedRows:
    """Sorted, range-partitioned rows for a few groups of any size. Group keys must be non-null.

    Each task accumulates within its own partition and adds the sizes of the preceding partitions
    as an offset. Range boundaries are sampled, so the rows are materialized to keep them stable.
    """

    def __init__(self, df: DataFrame, order: SortOrder, by: Sequence[str] = ()):
        sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        position_cols = {
            "_range": spark_partition_id(),
            "_counter": monotonically_increasing_id(),
        }
        self._stored = materialize(sorted_df.withColumns(position_cols))
        self._order, self._by = order, by
        self.rows = self._stored.drop(*position_cols)

    def numbered(self, row_number_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        offsets = self._offsets(count("*"), F.min("_counter").alias("_first"))
        row_number = col("before") + col("_counter") - col("_first") + 1
        return self._with(offsets).select(
            *self.rows.columns, row_number.alias(row_number_col)
        )

    def running_total(
        self, weight_col: str, range_filter: Column | None = None
    ) -> DataFrame:
        """Add `running`, the inclusive cumulative weight, and `total`, the group's total weight.

        `range_filter` can select ranges by the weight `before` them, their `size`, and the `total`.
        """
        offsets = self._offsets(F.sum(weight_col))
        rows = self._with(
            offsets if range_filter is None else offsets.where(range_filter)
        )
        cumulative_window = (
            Window.partitionBy("_range", *self._by)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running = col("before") + F.sum(weight_col).over(cumulative_window)
        return rows.select(*self.rows.columns, running.alias("running"), "total")

    def _offsets(self, size: Column, *extra_aggs: Column) -> DataFrame:
        """Compute each group's `size` per range, the sum `before` that range, and the `total`.

        Groups are contiguous, so the row count is at most the number of ranges plus groups.
        """
        sizes = self._stored.groupBy("_range", *self._by).agg(
            size.alias("size"), *extra_aggs
        )
        totals, offsets = Counter(), []
        for row in sorted(sizes.collect()):
            group_key = tuple(row[name] for name in self._by)
            offsets.append((row, group_key, totals[group_key]))
            totals[group_key] += row["size"]
        return create_small_dataframe(
            sizes.sparkSession,
            [(*row, offset, totals[group_key]) for row, group_key, offset in offsets],
            sizes.withColumns({"before": col("size"), "total": col("size")}).schema,
        )

    def _with(self, offsets: DataFrame) -> DataFrame:
        return self._stored.join(broadcast(offsets), ["_range", *self._by])


def number_rows(
    df: DataFrame, order: SortOrder, row_number_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, either globally or within each of a few large groups."""
    return RangePartitionedRows(df, order, by).numbered(row_number_col)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: dict[str, Column],
    numbering: tuple[str, SortOrder] | None = None,
) -> DataFrame:
    """Add per-`key` `aggregates` to every row and, optionally, a row number within the key.

    Regular keys need one shuffle and a window. Hot keys are instead pre-aggregated and numbered
    using range partitions, so no single task holds all their rows. The key must not be null.
    """
    window = Window.partitionBy(key)
    window_cols = {}
    if numbering:
        row_number_col, order = numbering
        window_cols[row_number_col] = (
            F.row_number().over(window.orderBy(*order)).cast("bigint")
        )
        # Use the same ordering so the aggregates and the row number share one sort and pass.
        window = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    window_cols |= {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df.withColumns(window_cols)

    annotated_df = with_salt_counts(df, key, hot_keys)
    regular_df = annotated_df.where(col("_pieces") == 1).drop("_pieces")
    hot_df = annotated_df.where(col("_pieces") > 1).drop("_pieces")
    hot_key_aggs = hot_df.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    if numbering:
        hot_df = number_rows(hot_df, order, row_number_col, by=[key])
    return regular_df.withColumns(window_cols).unionByName(
        hot_df.join(broadcast(hot_key_aggs), key)
    )
