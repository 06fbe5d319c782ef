"""Exact statistics for numeric series, computed from frequency tables.

A frequency table has one row per `series` name and distinct `value`, with its count `n`. It holds
a small number of series, each of any size. Pre-aggregating collapses a hot value into one row and
avoids `percentile`, which collects all distinct values in a single task.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
)

from recolake.operators.ranking import RangePartitionedRows

MIN_DENSITY = 1e-12

# At this accuracy the sketch's relative rank error is at most 1/2000. A margin of four times that
# on each side is guaranteed to contain the two values the exact quantile is interpolated from.
SKETCH_ACCURACY = 2000
_SKETCH_MARGIN = 4 / SKETCH_ACCURACY


def count_values(df: DataFrame, value: Column) -> DataFrame:
    """Return the distinct non-null values of one series as doubles, with their counts."""
    values_df = df.select(value.alias("value")).dropna()
    counts_df = values_df.groupBy("value").agg(count("*").alias("n"))
    return counts_df.withColumn("value", col("value").cast("double"))


def range_partition_by_value(counts_df: DataFrame) -> RangePartitionedRows:
    """Materialize the frequency table, range-partitioned by value."""
    return RangePartitionedRows(counts_df, ["value"], by=["series"])


def compute_quantiles(
    partitioned_counts: RangePartitionedRows, **probabilities: float
) -> DataFrame:
    """Compute the named exact quantiles of each series using linear interpolation.

    Running totals are computed only for ranges that contain a requested quantile.
    """
    positions = {name: (col("total") - 1) * p for name, p in probabilities.items()}
    start = col("before") - 1
    end = col("before") + col("size")
    contains_quantile = reduce(
        or_, (position.between(start, end) for position in positions.values())
    )

    def interpolate(position: Column) -> Column:
        first_position = col("running") - col("n")
        lower = F.max(when(first_position <= floor(position), col("value")))
        upper = F.max(when(first_position <= ceil(position), col("value")))
        return lower + F.max(position - floor(position)) * (upper - lower)

    grouped = partitioned_counts.running_total("n", contains_quantile).groupBy("series")
    return grouped.agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def quantile_bounds(value: Column, probabilities: Iterable[float]) -> Column:
    """Return an aggregate expression for the lower and upper bounds of each quantile.

    `probabilities` must be ascending. The result is null for fewer than `SKETCH_ACCURACY` values.
    """
    percentiles = [
        min(max(p + sign * _SKETCH_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    bounds = percentile_approx(value, percentiles, SKETCH_ACCURACY)
    return when(count(value) >= SKETCH_ACCURACY, bounds)


def coarsen_to_bounds(value: Column, bounds: Sequence[float] | None) -> Column:
    """Keep values within a `quantile_bounds` interval and snap the rest to an adjacent bound.

    This reduces cardinality while preserving order, so the bounded quantiles are unchanged.
    """
    if not bounds:
        return value
    result = when(value.isNotNull(), bounds[0])
    for low, high in zip(bounds[::2], bounds[1::2]):
        result = when(value >= low, least(value, lit(high))).otherwise(result)
    return result


def mean() -> Column:
    """Return an aggregate expression for the count-weighted mean of a frequency table."""
    return try_divide(F.sum(col("value") * col("n")), F.sum("n"))


def compute_moments(counts_df: DataFrame) -> DataFrame:
    """Compute `count`, `mean`, sample standard `deviation`, `low` and `high` for each series.

    `counts_df` is read twice, so it should be materialized.
    """
    means_df = broadcast(counts_df.groupBy("series").agg(mean().alias("mean")))
    sum_of_squares = F.sum(col("n") * (col("value") - col("mean")) ** 2)
    return (
        counts_df.join(means_df, "series")
        .groupBy("series", "mean")
        .agg(
            F.sum("n").alias("count"),
            sqrt(try_divide(sum_of_squares, F.sum("n") - 1)).alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def compute_histogram(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the count `n` in `num_bins` equal-width bins between each series' min and max.

    Empty bins are included, and a constant series gets a range of width 1 centred on its value.
    `counts_df` is read twice, so it should be materialized.
    """
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy("series").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    width = col("high") - col("low")
    index = col("bin_index")
    value_bin = least(lit(num_bins - 1), floor(num_bins * (col("value") - low) / width))
    binned_df = counts_df.join(broadcast(ranges_df), "series").select(
        *ranges_df.columns, value_bin.cast("int").alias("bin_index"), "n"
    )
    all_bins = explode(sequence(lit(0), lit(num_bins - 1)))
    empty_bins_df = ranges_df.select(
        "*", all_bins.alias("bin_index"), lit(0).alias("n")
    )
    histogram_df = (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*ranges_df.columns, index)
        .agg(F.sum("n").alias("n"))
    )
    return histogram_df.select(
        "series",
        index,
        (low + index * width / num_bins).alias("bin_low"),
        (low + (index + 1) * width / num_bins).alias("bin_high"),
        "n",
    )


def estimate_density(counts_df: DataFrame, num_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant series using Scott's rule.

    `counts_df` is read several times, so it should be materialized.
    """
    moments_df = compute_moments(counts_df).where(col("low") < col("high"))
    bandwidth = col("count") ** -0.2 * col("deviation")
    grid_value = col("low") + col("grid_index") * (col("high") - col("low")) / (
        num_points - 1
    )
    kernel = exp(-(((col("grid_value") - col("value")) / bandwidth) ** 2) / 2)
    density = F.sum(
        kernel * col("n") / (col("count") * bandwidth * math.sqrt(2 * math.pi))
    )
    return (
        counts_df.join(broadcast(moments_df), "series")
        .withColumn("grid_index", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("grid_value", grid_value)
        .groupBy("series", "grid_index", "grid_value")
        .agg(when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )


def compute_box_plot_stats(counts_df: DataFrame) -> DataFrame:
    """Compute `count`, `mean`, quartiles and whiskers (within 1.5 * IQR) for each series."""
    partitioned_counts = range_partition_by_value(counts_df)
    quartiles_df = compute_quantiles(partitioned_counts, q1=0.25, median=0.5, q3=0.75)
    value = col("value")
    max_whisker_length = 1.5 * (col("q3") - col("q1"))
    return (
        partitioned_counts.rows.join(broadcast(quartiles_df), "series")
        .groupBy(*quartiles_df.columns)
        .agg(
            F.sum("n").alias("count"),
            mean().alias("mean"),
            F.min(when(value >= col("q1") - max_whisker_length, value)).alias(
                "whisker_low"
            ),
            F.max(when(value <= col("q3") + max_whisker_length, value)).alias(
                "whisker_high"
            ),
        )
    )
