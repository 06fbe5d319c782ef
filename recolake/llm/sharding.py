"""Partition a corpus into shards of nearly equal byte size, keeping duplicate texts together.

Groups of identical texts are ordered by digest, which also randomizes their order for training. A
binary search finds the minimum shard capacity at which a greedy pass fits all groups in that order.

The groups are never collected to the driver. The search runs on a histogram of total bytes per
digest prefix. Only prefixes that contain a shard boundary are refined, with one more aggregation
per round, until all boundaries lie between groups. The histogram therefore grows with the number
of shards and the logarithm of the corpus size.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from recolake.errors import InvalidSettingsError
from recolake.llm.corpus import document_id, text_or_empty
from recolake.sources.scratch import materialize

# A prefix range with at most this many groups is expanded into individual groups in one step.
MAX_LISTED_GROUPS = 1024


class PrefixRange(NamedTuple):
    """The total byte size and number of the groups that share a digest prefix."""

    prefix: str
    size: int
    groups: int


class PrefixHistogram:
    """A histogram of groups over consecutive prefix ranges, addressed by byte offset.

    A range with several groups is assumed to be splittable at any offset, so the computed capacity
    is a lower bound. If no boundary falls inside such a range, it is the true minimum.
    """

    def __init__(self, prefix_ranges: list[PrefixRange]):
        self.stretches = sorted(prefix_ranges)
        self.edges = [
            0,
            *accumulate(prefix_range.size for prefix_range in self.stretches),
        ]
        self.total = self.edges[-1]

    def smallest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            end = 0
            for _ in range(num_shards):
                end = self._around(end + capacity)[0]
            return end == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def cuts(self, num_shards: int, capacity: int) -> list[int]:
        """Return the start offset of each shard after the first, using slack to balance sizes."""
        lower_bounds = [self.total]
        for _ in range(num_shards - 1):
            lower_bounds.append(self._around(lower_bounds[-1] - capacity)[1])
        boundaries = [0]
        for remaining in range(num_shards - 1, 0, -1):
            target = boundaries[-1] + max(
                1, (self.total - boundaries[-1]) // (remaining + 1)
            )
            below, above = self._around(target)
            nearest = (
                below
                if below > boundaries[-1] and target - below <= above - target
                else above
            )
            upper_bound = self._around(boundaries[-1] + capacity)[0]
            boundaries.append(min(max(nearest, lower_bounds[remaining]), upper_bound))
        return boundaries[1:]

    def divided_by(self, boundaries: list[int]) -> set[PrefixRange]:
        """Return the prefix ranges that have a boundary strictly inside them."""
        return {
            self.stretch_at(boundary)
            for boundary in set(boundaries).difference(self.edges)
        }

    def stretch_at(self, offset: int) -> PrefixRange:
        return self.stretches[bisect_right(self.edges, offset) - 1]

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid boundaries at or before `offset`, and at or after it."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.edges, offset) - 1
        if self.edges[index] == offset or self.stretches[index].groups > 1:
            return offset, offset
        return self.edges[index], self.edges[index + 1]


def assign_shards(
    docs: DataFrame, num_shards: int, max_listed_groups: int = MAX_LISTED_GROUPS
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `digest` and the assigned `shard` and `slot` per row.

    A row's size is its UTF-8 byte length plus 1 for a separator, so a null text has size 1 and is
    grouped with empty texts. The largest shard is as small as any contiguous split in digest order
    allows. `slot` is the zero-based position within the shard, ordered by digest and id. Duplicate
    rows each count towards the size and get their own slot. Trailing shards stay empty if there
    are too few groups.
    """
    if num_shards < 1:
        raise InvalidSettingsError("There must be at least one shard.")
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = materialize(
        docs.select(
            document_id(),
            (F.length(text_bytes).cast("bigint") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            sha2(text_bytes, 256).alias("digest"),
        )
    )
    groups = materialize(
        doc_metadata.groupBy("digest").agg(F.sum("size").alias("size"))
    )
    boundaries = _find_shard_boundaries(groups, num_shards, max_listed_groups)
    return _assign_slots(
        doc_metadata.withColumn(
            "shard", _count_boundaries_reached(boundaries, 0, len(boundaries))
        )
    )


def _find_shard_boundaries(
    groups: DataFrame, num_shards: int, max_listed_groups: int
) -> list[str]:
    """Return the starting digest prefix of each shard after the first."""
    histogram = PrefixHistogram(_aggregate_by_prefix(groups, lit(2)))
    while True:
        boundaries = histogram.cuts(num_shards, histogram.smallest_capacity(num_shards))
        split_ranges = histogram.divided_by(boundaries)
        if not split_ranges:
            return [
                histogram.stretch_at(boundary).prefix
                for boundary in boundaries
                if boundary < histogram.total
            ]
        prefixes_to_refine = defaultdict(list)
        for prefix, _, num_groups in split_ranges:
            extra_digits = (
                12
                if num_groups <= max_listed_groups
                else 1 if num_groups <= 16 * max_listed_groups else 2
            )
            prefixes_to_refine[len(prefix), len(prefix) + extra_digits].append(prefix)
        prefix_lengths = [
            when(substring("digest", 1, length).isin(prefixes), new_length)
            for (length, new_length), prefixes in prefixes_to_refine.items()
        ]
        unsplit_ranges = [
            prefix_range
            for prefix_range in histogram.stretches
            if prefix_range not in split_ranges
        ]
        histogram = PrefixHistogram(
            unsplit_ranges + _aggregate_by_prefix(groups, coalesce(*prefix_lengths))
        )


def _aggregate_by_prefix(groups: DataFrame, prefix_length: Column) -> list[PrefixRange]:
    """Aggregate groups by digest prefix, skipping those whose `prefix_length` is null."""
    grouped = groups.where(prefix_length.isNotNull()).groupBy(
        substring("digest", 1, prefix_length)
    )
    return [
        PrefixRange(*row) for row in grouped.agg(F.sum("size"), count("*")).collect()
    ]


def _count_boundaries_reached(boundaries: list[str], low: int, high: int) -> Column:
    """Build a binary search expression that counts the boundaries at or below a row's digest."""
    if low == high:
        return lit(low)
    middle = (low + high) // 2
    lower_branch = when(
        col("digest") < boundaries[middle],
        _count_boundaries_reached(boundaries, low, middle),
    )
    return lower_branch.otherwise(
        _count_boundaries_reached(boundaries, middle + 1, high)
    )


def _assign_slots(df: DataFrame) -> DataFrame:
    """Number rows per shard, range partitioning so no task holds a whole shard or large group."""
    sorted_rows = df.repartitionByRange("digest", "doc_id").sortWithinPartitions(
        "digest", "doc_id"
    )
    position_columns = {
        "part": spark_partition_id(),
        "counter": monotonically_increasing_id(),
    }
    indexed_rows = materialize(sorted_rows.withColumns(position_columns))
    # Shards are contiguous, so this has at most as many rows as partitions plus shards.
    partition_stats = indexed_rows.groupBy("shard", "part").agg(
        count("*").alias("rows"), F.max("counter").alias("last")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - 1
    offsets = partition_stats.select(
        "shard", "part", (last_slot - col("last")).alias("shift")
    )
    slot = (col("counter") + col("shift")).alias("slot")
    return indexed_rows.join(broadcast(offsets), ["shard", "part"]).select(
        *df.columns, slot
    )
