"""Exact substring deduplication: remove every repeated passage in a corpus by sorting suffixes.

A window is a substring of the given width. Identical windows are adjacent in suffix order and
share a prefix of that width. A single sorted list for the whole corpus would have to be rewritten
for every byte of its longest text, so the corpus is partitioned without missing any duplicates:

1. Each window is keyed by its anchor (minimizer), the smallest hash of its shorter substrings.
   Identical windows have the same anchor, and consecutive windows sharing one form a fragment.
2. A fragment with a unique anchor cannot repeat, so it is never extracted or shuffled.
3. The remaining fragments are grouped by anchor and sorted in small collections by
   `collection_bwt`. The anchor substring, common to all its windows, is replaced by a short code.
4. Fragments of a hot anchor, one too frequent for a single task, are processed recursively as a
   separate corpus, deduplicated and with longer anchors.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from recolake.errors import InvalidSettingsError
from recolake.llm import ragged
from recolake.llm.collection_bwt import find_repeat_starts
from recolake.llm.corpus import (
    document_id,
    map_text_batches,
    evaluate_once,
    text_or_empty,
)
from recolake.operators.arrow import arrow_schema, rows_to_table
from recolake.operators.frames import union_all
from recolake.operators.joins import join_lookup
from recolake.operators.sizing import fits_broadcast
from recolake.sources.scratch import materialize, get_scratch_folder, write_scratch

WINDOW_BYTES = 200
# Longer anchors reduce the data to sort but increase the number of anchors to count.
ANCHOR_LENGTH_RATIO = 0.6
HOT_FRAGMENT_THRESHOLD = 20_000
COLLECTION_BYTES = 1 << 18
FRAGMENTS_PER_TASK = 50_000
WINDOW_BATCH_SIZE = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15
# An anchor is encoded as this marker byte, never valid in UTF-8, plus an id in three 7-bit bytes.
CODE_MARK = 0xFE
CODE_BYTES = 4
PERIODIC = -1

_FRAGMENT_INDEX_SCHEMA = (
    "id binary, last int, "
    "anchor array<bigint>, first array<int>, windows array<int>, anchor_at array<int>"
)
_RUNS_SCHEMA = "id binary, first int, last int"


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    hot_threshold: int = HOT_FRAGMENT_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` (`start`, `end`) and `kept` bytes per row.

    A byte is removed if it lies in a substring of `width` UTF-8 bytes that also occurs elsewhere,
    either in another row (including duplicate rows) or in the same text (including overlaps). All
    occurrences are removed. Spans are maximal and end-exclusive. They may split a multi-byte
    character, so `kept` is binary. Texts shorter than `width` are unchanged, and null texts are
    treated as empty.
    """
    if width < 1:
        raise InvalidSettingsError("A repeat must be at least one byte long.")
    texts = docs.select(document_id(), text_or_empty().cast("binary").alias("text"))
    runs = _find_repeated_windows(
        texts, width, math.ceil(ANCHOR_LENGTH_RATIO * width), hot_threshold
    )
    with_spans = join_lookup(
        _with_content_id(texts),
        materialize(_merge_runs_into_spans(runs, width)),
        "id",
        "left",
    )
    spans = coalesce("spans", array())

    def extract_retained_segments(text: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(text)),
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )

    return with_spans.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        concat_ws("", evaluate_once(col("text"), extract_retained_segments))
        .cast("binary")
        .alias("kept"),
    )


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's anchor, first window, window count and anchor offset.

    The offset is relative to the fragment. It is `PERIODIC` if the fragment contains its anchor
    more than once and may therefore have internal repeats.
    """

    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray


class AnchorSplitter:
    """Splits texts into fragments for a given window `width` and anchor `length`."""

    def __init__(self, width: int, length: int):
        self.width, self.length = width, length
        num_powers = WINDOW_BATCH_SIZE + width
        self._powers = np.cumprod(np.full(num_powers, HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(num_powers, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def fragments(self, text: bytes) -> Iterator[Fragments]:
        """Yield the fragments of a text in batches of at most `WINDOW_BATCH_SIZE` windows."""
        for offset in range(0, len(text) - self.width + 1, WINDOW_BATCH_SIZE):
            hashes = self._hashes(
                text[offset : offset + WINDOW_BATCH_SIZE + self.width - 1]
            )
            min_positions = self._smallest(hashes)
            run_starts = ragged.find_run_starts(min_positions)
            boundaries = np.append(
                run_starts[ragged.find_run_starts(hashes[min_positions[run_starts]])],
                len(min_positions),
            )
            if len(
                long_runs := np.flatnonzero(
                    boundaries[1:] - boundaries[:-1] > self.width
                )
            ):
                split_points = [
                    np.arange(boundaries[run], boundaries[run + 1], self.width)
                    for run in long_runs
                ]
                boundaries = np.unique(np.concatenate([boundaries, *split_points]))
            starts = boundaries[:-1]
            ends = boundaries[1:]
            anchor_positions = min_positions[boundaries[:-1]]
            anchor_offsets = np.where(
                anchor_positions == min_positions[ends - 1],
                anchor_positions - starts,
                PERIODIC,
            )
            yield Fragments(
                hashes[anchor_positions], starts + offset, ends - starts, anchor_offsets
            )

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Locate each window's leftmost minimum hash by packing positions into the low bits."""
        position_mask = (1 << len(self._powers).bit_length()) - 1
        hashes_per_window = self.width - self.length + 1
        minima = hashes & ~position_mask | np.arange(len(hashes))
        num_covered = 1
        while num_covered < hashes_per_window:
            step = min(num_covered, hashes_per_window - num_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            num_covered = num_covered + step
        return minima & position_mask

    def _hashes(self, text: bytes) -> np.ndarray:
        """Compute a polynomial rolling hash at each offset. Collisions only affect performance."""
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(text, np.uint8) * self._powers[: len(text)],
            out=prefix_sums[1:],
        )
        scaled_hashes = prefix_sums[self.length :] - prefix_sums[: -self.length]
        return (scaled_hashes * self._inverses[: len(scaled_hashes)]).view(np.int64)


class FragmentCollection:
    """Buffers several anchors' distinct fragments and their occurrences for one suffix sort."""

    def __init__(self, width: int, length: int):
        self.size = 0
        self._width = width
        self._length = length
        self._codes = {}
        self._by_width = defaultdict(dict)
        self._settled = []

    def add(self, fragments: list[tuple[bytes, int, bytes, int]]) -> None:
        """Add all fragments of one anchor. Sorting is skipped if every fragment has a duplicate."""
        can_encode = all(
            anchor_offset != PERIODIC and CODE_MARK not in text
            for text, anchor_offset, _, _ in fragments
        )
        width = self._width - self._length + CODE_BYTES if can_encode else self._width
        occurrences = defaultdict(list)
        for text, anchor_offset, text_id, start in fragments:
            occurrences[
                self._coded(text, anchor_offset) if can_encode else text
            ].append((text_id, start))
        self.size += len(fragments)
        if min(map(len, occurrences.values())) > 1:
            for text, _, text_id, start in fragments:
                self._settled.append((text_id, start, start + len(text) - self._width))
        else:
            self._by_width[width].update(occurrences)
            self.size += sum(map(len, occurrences))

    def runs(self, scratch_uri: str) -> Iterator[tuple[bytes, int, int]]:
        """Yield the text id and the first and last window offsets of each repeated window run."""
        yield from self._settled
        for width, fragments in self._by_width.items():
            repeat_masks = find_repeat_starts(list(fragments), width, scratch_uri)
            for (text, occurrences), mask in zip(fragments.items(), repeat_masks):
                for first, last in (
                    _find_runs(mask)
                    if len(occurrences) == 1
                    else [(0, len(text) - width)]
                ):
                    yield from (
                        (text_id, start + first, start + last)
                        for text_id, start in occurrences
                    )

    def _coded(self, text: bytes, anchor_offset: int) -> bytes:
        anchor_id = self._codes.setdefault(
            text[anchor_offset : anchor_offset + self._length], len(self._codes)
        )
        code = bytes(
            [CODE_MARK, anchor_id >> 14, anchor_id >> 7 & 0x7F, anchor_id & 0x7F]
        )
        return text[:anchor_offset] + code + text[anchor_offset + self._length :]


def _find_repeated_windows(
    texts: DataFrame, width: int, length: int, hot_threshold: int | None
) -> DataFrame:
    """Find runs of repeated windows, from offset `first` to `last` inclusive, per text `id`."""
    fragment_index = materialize(
        _build_fragment_index(texts, AnchorSplitter(width, length))
    )
    duplicate_text_runs = fragment_index.where("copies > 1").select(
        "id", lit(0).alias("first"), "last"
    )
    exploded = fragment_index.select("id", inline(arrays_zip(*Fragments._fields)))
    is_hot = col("uses") > hot_threshold if hot_threshold else lit(False)
    repeated_anchors = write_scratch(
        exploded.groupBy("anchor")
        .agg(F.sum(when(col("anchor_at") == PERIODIC, 2).otherwise(1)).alias("uses"))
        .where("uses > 1"),
        uses=F.sum("uses"),
        hot=count_if(is_hot),
    )
    if not repeated_anchors.rows:
        return duplicate_text_runs
    fragments = _cut(
        texts, join_lookup(exploded, repeated_anchors.frame, "anchor"), is_hot, width
    )
    num_tasks = repeated_anchors.metrics["uses"] // FRAGMENTS_PER_TASK
    if not repeated_anchors.metrics["hot"]:
        return duplicate_text_runs.union(
            _find_repeats_by_anchor(fragments, width, length, num_tasks)
        )

    fragments = materialize(fragments)
    hot_fragments = fragments.where("hot").select(
        struct("id", "first").alias("source"), "text"
    )
    # Once the anchor spans the whole window, its fragments are almost all duplicates of each other.
    recursion_args = (
        width - (width - length) // 8,
        hot_threshold if length < width else None,
    )
    relative_runs = materialize(
        _find_repeated_windows(hot_fragments, width, *recursion_args)
    )
    hot_runs = join_lookup(
        _with_content_id(hot_fragments).drop("text"), relative_runs, "id"
    ).select(
        "source.id",
        *((col("source.first") + col(name)).alias(name) for name in ("first", "last")),
    )
    non_hot_runs = _find_repeats_by_anchor(
        fragments.where("NOT hot"), width, length, num_tasks
    )
    return union_all([duplicate_text_runs, non_hot_runs, hot_runs])


def _with_content_id(texts: DataFrame) -> DataFrame:
    """Add a content hash `id`: the first 128 bits of the text's SHA-256."""
    return texts.withColumn("id", substring(unhex(sha2("text", 256)), 1, 16))


def _build_fragment_index(texts: DataFrame, splitter: AnchorSplitter) -> DataFrame:
    """Return `id`, the `last` window offset, the `Fragments` arrays and `copies` per distinct text.

    Texts shorter than one window are skipped.
    """

    def index_batch(batch: pa.RecordBatch) -> list:
        chunks_by_text = [
            list(splitter.fragments(text)) for text in batch["text"].to_pylist()
        ]
        columns = map(
            np.concatenate,
            zip(*(chunk for chunks in chunks_by_text for chunk in chunks)),
        )
        fragment_counts = [
            sum(len(chunk.first) for chunk in chunks) for chunks in chunks_by_text
        ]
        return [
            batch["id"],
            batch["last"],
            *(ragged.to_list_column(column, fragment_counts) for column in columns),
        ]

    last_offset = (F.length("text") - splitter.width).alias("last")
    eligible_texts = _with_content_id(
        texts.select("text", last_offset).where("last >= 0")
    )
    first_values = [F.first(name).alias(name) for name in Fragments._fields]
    indexed = map_text_batches(eligible_texts, index_batch, _FRAGMENT_INDEX_SCHEMA)
    return indexed.groupBy("id", "last").agg(*first_values, count("*").alias("copies"))


def _cut(
    texts: DataFrame, candidates: DataFrame, is_hot: Column, width: int
) -> DataFrame:
    """Extract the `text` of each candidate fragment from the deduplicated source texts."""
    fragment_struct = struct(*Fragments._fields, is_hot.alias("hot"))
    candidates_by_text = materialize(
        candidates.groupBy("id").agg(collect_list(fragment_struct).alias("wanted"))
    )
    source_texts = _with_content_id(texts.select("text"))
    candidate_ids = candidates_by_text.select("id")
    if fits_broadcast(candidate_ids):
        source_texts = source_texts.join(broadcast(candidate_ids), "id", "left_semi")

    def extract_fragments(text: Column) -> Column:
        def with_text(fragment: Column) -> Column:
            fragment_text = substring(
                text, fragment["first"] + 1, fragment["windows"] + width - 1
            )
            return fragment.withField("text", fragment_text).dropFields("windows")

        return transform("wanted", with_text)

    joined = source_texts.dropDuplicates(["id"]).join(candidates_by_text, "id")
    return joined.select("id", inline(evaluate_once(col("text"), extract_fragments)))


def _find_repeats_by_anchor(
    fragments: DataFrame, width: int, length: int, num_tasks: int
) -> DataFrame:
    """Repartition fragments by anchor and find their repeated windows."""
    spark = fragments.sparkSession
    schema = arrow_schema(_RUNS_SCHEMA)
    scratch_uri = get_scratch_folder(spark).fresh("suffixes").make_folder().uri

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        collection = FragmentCollection(width, length)
        for _, anchor_rows in groupby(rows, itemgetter(0)):
            collection.add([row[1:] for row in anchor_rows])
            if collection.size >= COLLECTION_BYTES:
                yield from rows_to_table(
                    collection.runs(scratch_uri), schema
                ).to_batches()
                collection = FragmentCollection(width, length)
        yield from rows_to_table(collection.runs(scratch_uri), schema).to_batches()

    return (
        fragments.select("anchor", "text", "anchor_at", "id", "first")
        .repartition(max(num_tasks, spark.sparkContext.defaultParallelism), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_partition_repeats, _RUNS_SCHEMA)
    )


def _find_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the first and last index of each run of true values. `mask` must end with false."""
    boundaries = ragged.find_run_starts(mask).tolist()[0 if mask[0] else 1 :]
    return [(start, end - 1) for start, end in zip(boundaries[::2], boundaries[1::2])]


def _merge_runs_into_spans(runs: DataFrame, width: int) -> DataFrame:
    """Merge the byte intervals covered by window runs into maximal `spans` per `id`."""
    intervals = runs.select(
        "id", col("first").alias("start"), (col("last") + width).alias("end")
    )
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", coalesce(col("start") > previous_max_end, lit(True))
        )
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy("id", "number")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
