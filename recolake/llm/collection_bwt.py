"""Sort all suffixes of a string collection with the BCR algorithm.

Implements the Bauer-Cox-Rosone construction, extended with longest common prefix (LCP) lengths.
Strings are read right to left, and each pass inserts one more suffix of every string into the
collection's Burrows-Wheeler transform (BWT). A pass scans the previous generation and writes the
next, so only one segment of rows is in memory at a time; the rest are spilled to sequential files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from recolake.llm import ragged
from recolake.sources.files import resolve_task_path

ROW_BITS = 19
SEGMENT_ROWS = 1 << ROW_BITS


class SuffixRows(NamedTuple):
    """A segment of consecutive suffixes in sorted order.

    `symbols` holds the preceding symbol (its byte plus 1, or 0 at the start of a string), `shared`
    the LCP length with the previous row, and `places` the position in the concatenated strings.
    """

    symbols: np.ndarray
    shared: np.ndarray
    places: np.ndarray


class SpillableRowBuffer:
    """A write-once, sequentially read buffer that spills all but its last segment to a file."""

    def __init__(self, spill_dir: str, segment_rows: int):
        self._folder = spill_dir
        self._segment_rows = segment_rows
        self._last = self._path = None
        self._writing = ExitStack()

    def append(self, rows: SuffixRows) -> None:
        num_segments = -(-len(rows.symbols) // self._segment_rows)
        for segment in zip(*(np.array_split(column, num_segments) for column in rows)):
            if self._last:
                self._file(pa.record_batch(self._last._asdict()))
            self._last = SuffixRows(*segment)

    def __iter__(self) -> Iterator[SuffixRows]:
        if self._path:
            self._writing.close()
            with self._system.open_input_stream(self._path) as stream:
                yield from (
                    SuffixRows(*map(np.asarray, batch))
                    for batch in pa.ipc.open_stream(stream)
                )
        yield self._last

    def discard(self) -> None:
        """Delete the spill file, if one was created."""
        if self._path:
            self._writing.close()
            self._system.delete_file(self._path)

    def _file(self, segment: pa.RecordBatch) -> None:
        if not self._path:
            self._system, self._path = resolve_task_path(
                f"{self._folder}/{uuid.uuid4().hex}"
            )
            stream = self._writing.enter_context(
                self._system.open_output_stream(self._path)
            )
            self._writer = self._writing.enter_context(
                pa.ipc.new_stream(stream, segment.schema)
            )
        self._writer.write(segment)


def iter_sorted_suffixes(
    strings: Sequence[bytes],
    max_lcp: int,
    spill_dir: str,
    segment_rows: int = SEGMENT_ROWS,
) -> Iterator[SuffixRows]:
    """Yield the sorted suffixes of one or more strings, with LCP lengths capped at `max_lcp`.

    Positions index the concatenated strings, with one extra per string for its empty suffix. Ties
    are broken by string order. Spill files are created in `spill_dir` and deleted afterwards.
    """
    ends = ragged.offsets([len(string) + 1 for string in strings])[1:] - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[ends] = 0
    text = text.astype(np.min_scalar_type(text.max()))
    lcp_dtype = np.min_scalar_type(max_lcp)
    position_dtype = np.min_scalar_type(len(text))

    def build_rows(positions: np.ndarray) -> SuffixRows:
        return SuffixRows(
            text[positions - 1],
            np.zeros(len(positions), lcp_dtype),
            positions.astype(position_dtype),
        )

    generation = SpillableRowBuffer(spill_dir, segment_rows)
    new_rows = build_rows(ends)
    insert_indices = np.arange(len(ends))
    generation.append(new_rows)
    symbol_counts = np.zeros(int(text.max()) + 1, np.int64)
    try:
        while new_rows.symbols.any():
            symbol_counts += np.bincount(new_rows.symbols, minlength=len(symbol_counts))
            symbol_counts[0] = len(strings)
            active_indices = insert_indices[new_rows.symbols > 0]
            target_indices, lcp, positions = _locate_insertions(
                generation, active_indices, symbol_counts, max_lcp
            )
            new_rows, insert_indices = (
                build_rows(positions[positions >= 0]),
                target_indices[positions >= 0],
            )
            previous, generation = generation, SpillableRowBuffer(
                spill_dir, segment_rows
            )
            for segment in _merge_suffix_rows(
                previous, new_rows, insert_indices, target_indices, lcp
            ):
                generation.append(segment)
            previous.discard()
        yield from generation
    finally:
        generation.discard()


def find_repeat_starts(
    strings: Sequence[bytes], min_length: int, spill_dir: str
) -> list[np.ndarray]:
    """Return a mask per string marking where a repeated substring of `min_length` bytes starts."""
    offsets = ragged.offsets([len(string) + 1 for string in strings])
    is_repeat = np.zeros(offsets[-1], bool)
    prev_position = 0
    for rows in iter_sorted_suffixes(strings, min_length, spill_dir) if strings else ():
        matches_prev = rows.shared == min_length
        is_repeat[rows.places[matches_prev]] = True
        is_repeat[np.append(prev_position, rows.places[:-1])[matches_prev]] = True
        prev_position = rows.places[-1]
    return np.split(is_repeat, offsets[1:])[:-1]


def _locate_insertions(
    generation: SpillableRowBuffer,
    active_indices: np.ndarray,
    symbol_counts: np.ndarray,
    max_lcp: int,
) -> tuple[np.ndarray, ...]:
    """Find where to insert the suffixes at `active_indices` after extending them by one symbol.

    Uses the LF mapping: the n-th row with symbol c maps to the n-th suffix that starts with c.
    That suffix's LCP is one more than the minimum LCP since the previous row with c.
    Returns sorted row indices in the next generation, their LCP lengths, and the position of each
    new suffix, or -1 for an existing suffix whose predecessor may have changed.
    """
    next_row = ragged.offsets(symbol_counts)[:-1]
    offset = 0
    results = []
    running_min_lcp = np.full(len(symbol_counts), -1)
    row_mask = np.int64(SEGMENT_ROWS - 1)
    symbol_starts = np.arange(len(symbol_counts) + 1, dtype=np.int32) << ROW_BITS
    for symbols, lcp, positions in generation:
        # Sorting by a packed (symbol, row) key groups rows by symbol and preserves their order.
        keys = np.left_shift(symbols, ROW_BITS, dtype=np.int32)
        keys |= np.arange(len(keys), dtype=np.int32)
        local_indices = (
            active_indices[
                (active_indices >= offset) & (active_indices < offset + len(keys))
            ]
            - offset
        )
        active_keys = np.sort(keys[local_indices])
        is_active = np.zeros(len(keys), bool)
        is_active[local_indices] = True
        keys.sort()
        bucket_offsets = keys.searchsorted(symbol_starts)
        ranks = keys.searchsorted(active_keys)
        bucket_sizes = bucket_offsets[1:] - bucket_offsets[:-1]
        present_symbols = np.flatnonzero(bucket_sizes[1:]) + 1

        ranks = np.sort(
            np.concatenate(
                [
                    ranks,
                    ranks[ranks + 1 < len(keys)] + 1,
                    bucket_offsets[present_symbols],
                ]
            )
        )
        ranks = ranks[ragged.find_run_starts(ranks)]
        rows = keys[ranks] & row_mask
        row_symbols = symbols[rows].astype(np.int64)
        is_first = ranks == bucket_offsets[row_symbols]
        padded_lcp = np.append(lcp, lcp.dtype.type(max_lcp))
        min_lcp = _range_minima(
            padded_lcp,
            np.where(is_first, 0, (keys[ranks - 1] & row_mask) + 1),
            rows + 1,
        )
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], running_min_lcp[row_symbols[is_first]]
        )
        target_indices = next_row[row_symbols] + ranks - bucket_offsets[row_symbols]
        new_positions = np.where(
            is_active[rows], positions[rows].astype(np.int64) - 1, -1
        )
        results.append(
            (target_indices, np.minimum(min_lcp + 1, max_lcp), new_positions)
        )

        tail_starts = (keys[bucket_offsets[present_symbols + 1] - 1] & row_mask) + 1
        tail_order = np.argsort(tail_starts)
        interval_minima = np.minimum.reduceat(padded_lcp, tail_starts[tail_order])
        running_min_lcp = np.minimum(running_min_lcp, lcp.min())
        running_min_lcp[present_symbols[tail_order]] = np.minimum.accumulate(
            interval_minima[::-1]
        )[::-1]
        next_row = next_row + bucket_sizes
        offset = offset + len(keys)
    columns = [np.concatenate(column) for column in zip(*results)]
    sort_order = np.argsort(columns[0], kind="stable")
    return tuple(column[sort_order] for column in columns)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Descending order lets `reduceat` skip the gaps."""
    order = np.argsort(-starts)
    minima = np.empty(len(starts), np.int64)
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _merge_suffix_rows(
    previous: SpillableRowBuffer,
    new_rows: SuffixRows,
    insert_indices: np.ndarray,
    target_indices: np.ndarray,
    lcp: np.ndarray,
) -> Iterator[SuffixRows]:
    """Merge `new_rows` into `previous` at `insert_indices` and update LCPs at `target_indices`."""
    old_rows_before = insert_indices - np.arange(len(insert_indices))
    num_read = 0
    num_inserted = 0
    for segment in previous:
        start = num_read + num_inserted
        num_read = num_read + len(segment.symbols)
        inserts = slice(
            num_inserted,
            num_inserted := np.searchsorted(old_rows_before, num_read, side="right"),
        )
        is_old = np.ones(num_read + num_inserted - start, bool)
        is_old[insert_indices[inserts] - start] = False
        merged = SuffixRows(
            *(np.empty(len(is_old), column.dtype) for column in segment)
        )
        for column, old_values, new_values in zip(merged, segment, new_rows):
            column[is_old], column[insert_indices[inserts] - start] = (
                old_values,
                new_values[inserts],
            )
        updates = slice(
            *np.searchsorted(target_indices, [start, num_read + num_inserted])
        )
        merged.shared[target_indices[updates] - start] = lcp[updates]
        yield merged
