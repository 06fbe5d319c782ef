"""Weighted fusion of ranked lists.

Each *owner* row has an ordered array of `sources` and the IDs it has already `seen`. Each source
maps to weighted lists. Seen IDs are filtered out of every list, and an ID at rank r of a filtered
list scores weight / log2(r + 1).

Exploding the lists would shuffle tens of thousands of rows per owner. For a large catalog, even
replicating them once per block of owners would multiply their total size many times. Instead, the
lists are written once to shared storage. Owners are hashed into blocks, each block is joined to
the addresses of its lists, and its task reads only those lists and sums the scores.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode

from recolake.operators.arrow import (
    arrow_schema,
    lists,
    iter_slices,
    split_by,
    rows_to_table,
)
from recolake.operators.blocks import BLOCK_COLUMN, apply_to_blocks, hash_to_block
from recolake.operators.frames import explode_with_rank
from recolake.operators.scored import (
    EMPTY_IDS,
    ScoredIds,
    top_k_indices,
    find_sorted_indices,
    normalize_scores,
)
from recolake.sources.files import (
    Location,
    get_input_folder,
    resolve_task_path,
    tasks_can_open,
    write_from_task,
)
from recolake.sources.scratch import (
    Written,
    new_scratch_path,
    materialize,
    write_parquet,
)
from recolake.sources.tables import Table

ID_DTYPE = np.dtype("<i8")

# Spark readers skip underscore-prefixed folders, so this one can sit alongside a table's files.
_LISTS = "_lists"
_MEMBERS = "members"
_LISTS_PER_FILE = 2048
# Number of a block's list entries to upcast to 64 bits at a time.
_ENCODE_BATCH_SIZE = 1 << 16


def packed_ids(ids: Column | str) -> Column:
    """Serialize an array of IDs to a binary column of 64-bit integers.

    Lists are replicated to many blocks, and binary values are copied in bulk whereas arrays are
    copied element by element.
    """

    @arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        return pa.array(
            [values.astype(ID_DTYPE).tobytes() for values in lists(column)], pa.binary()
        )

    return pack(ids)


def stage_ranked_lists(
    table: Table, ranked_lists_df: DataFrame, members: DataFrame
) -> Written:
    """Stage ranked lists so that `OwnerBlocks` can read them in place without copying.

    The table's rows hold the list addresses. If tasks cannot access the table's folder, the rows
    hold the lists inline instead.
    """
    if not tasks_can_open(table.location.uri):
        return table.draft(ranked_lists_df)
    folder = table.location.fresh("lists")
    staged = table.draft(_write_lists(ranked_lists_df, members, folder))
    folder.move_to(Location(table.spark, staged.uri) / _LISTS)
    return staged


def _write_lists(
    ranked_lists_df: DataFrame, members: DataFrame | None, target: Location
) -> DataFrame:
    """Write the lists to `target` and return the address of each `list_key`.

    An address consists of the `file`, the `start` and `size` in bytes, and the `length` in IDs.
    IDs are dictionary-encoded as indices into the stored `members`, then bit-packed.
    """
    members = _get_distinct_ids(ranked_lists_df) if members is None else members
    write_parquet(members.toDF("id"), target / _MEMBERS)
    folder = target.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, _LISTS_PER_FILE)
        ):
            id_lists = [
                np.frombuffer(blob.as_buffer(), ID_DTYPE) for blob in chunk["ids"]
            ]
            lengths = np.array([len(ids) for ids in id_lists])
            indices = _ids_to_indices(np.concatenate(id_lists), folder)
            packed = [
                _pack_bit_planes(list_indices)
                for list_indices in split_by(indices, lengths)
            ]
            filename = uuid.uuid4().hex
            sizes = np.array([len(blob) for blob in packed])
            write_from_task(f"{folder}/{filename}", b"".join(packed))
            yield pa.record_batch(
                {
                    "list_key": chunk["list_key"],
                    "file": pa.repeat(filename, len(chunk)),
                    "start": np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "length": lengths,
                }
            )

    schema = "list_key string, file string, start bigint, size bigint, length bigint"
    return ranked_lists_df.select("list_key", "ids").mapInArrow(write_batches, schema)


def _read_lists(addresses: pa.Table, folder: str) -> np.ndarray:
    """Read the lists at `addresses` as concatenated dictionary indices. Runs on executors."""
    filesystem, root = resolve_task_path(folder)
    lengths = addresses["length"].to_numpy()
    bit_widths = addresses["size"].to_numpy() // np.maximum(1, np.ceil(lengths / 8))
    indices = np.empty(
        lengths.sum(), np.min_scalar_type(2 ** int(bit_widths.max(initial=0)) - 1)
    )
    reads = zip(
        addresses.select(["file", "start", "size"]).to_pylist(),
        split_by(indices, lengths),
    )
    for filename, file_reads in groupby(reads, key=lambda read: read[0]["file"]):
        with filesystem.open_input_file(f"{root}/{filename}") as stream:
            for address, target in file_reads:
                packed = stream.read_at(address["size"], address["start"])
                target[:] = _unpack_bit_planes(packed, len(target))
    return indices


def _pack_bit_planes(values: np.ndarray) -> bytes:
    """Pack integers into bit planes, from the least significant bit to the highest set bit."""
    shifts = np.arange(int(values.max(initial=0)).bit_length())
    return np.packbits(
        (values >> shifts[:, None]).astype(np.uint8) & 1, axis=1
    ).tobytes()


def _unpack_bit_planes(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(-1, max(1, math.ceil(count / 8)))
    bits = np.unpackbits(planes, axis=1)[:, :count]
    return np.einsum("i,ij->j", 1 << np.arange(len(bits)), bits)


def _get_distinct_ids(ranked_lists_df: DataFrame) -> DataFrame:
    def extract_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), ID_DTYPE)
            yield pa.record_batch({"id": pd.unique(ids)})

    return ranked_lists_df.select("ids").mapInArrow(extract_ids, "id bigint").distinct()


def _iter_member_batches(folder: str) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, IDs) for each batch of the stored ID dictionary. Runs on executors."""
    (filesystem, root), offset = resolve_task_path(f"{folder}/{_MEMBERS}"), 0
    files = filesystem.get_file_info(FileSelector(root))
    for path in sorted(file.path for file in files if file.extension == "parquet"):
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for batch in parquet_file.iter_batches(use_threads=False):
                yield offset, batch["id"].to_numpy()
                offset += len(batch)


def _ids_to_indices(ids: np.ndarray, folder: str) -> np.ndarray:
    codes, unique_ids = pd.Index(ids).factorize()
    indices = np.full(len(unique_ids), -1)
    for offset, batch_ids in _iter_member_batches(folder):
        indexer = unique_ids.get_indexer(batch_ids)
        indices[indexer[indexer >= 0]] = offset + np.flatnonzero(indexer >= 0)
    if (indices < 0).any():
        raise ValueError("A list holds an id that is not among the members.")
    return indices[codes]


def _indices_to_ids(indices: np.ndarray, folder: str) -> np.ndarray:
    ids = np.empty(len(indices), ID_DTYPE)
    for offset, batch_ids in _iter_member_batches(folder):
        in_batch = (offset <= indices) & (indices < offset + len(batch_ids))
        ids[in_batch] = batch_ids[indices[in_batch] - offset]
    return ids


def _coded(indices: np.ndarray, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct IDs for `indices` and each entry's position in that array."""
    unique_indices = pd.unique(indices)
    ids, order = np.unique(
        _indices_to_ids(unique_indices.astype(ID_DTYPE), folder), return_index=True
    )
    code_lookup = pd.Index(unique_indices[order])
    codes = np.empty(len(indices), np.min_scalar_type(len(ids)))
    for start in range(0, len(indices), _ENCODE_BATCH_SIZE):
        batch_slice = slice(start, start + _ENCODE_BATCH_SIZE)
        codes[batch_slice] = code_lookup.get_indexer(indices[batch_slice])
    return ids, codes


class ListBlock:
    """The ranked lists for one block of owners, and the scores of the most recently fused owner."""

    def __init__(self, list_refs: pa.Table, folder: str):
        grouped = list_refs.group_by(
            ["file", "start", "size", "length", "weight"], use_threads=False
        )
        table = grouped.aggregate([("source", "list")])
        # Sort by weight first so that the file layout cannot affect summation order.
        table = table.sort_by(
            [(name, "ascending") for name in ("weight", "file", "start")]
        )
        lengths = table["length"].to_numpy()
        # Encode IDs as small dense integers so that scores can be accumulated in an array.
        self._ids, codes = _coded(_read_lists(table, folder), folder)
        discounts = 1 / np.log2(np.arange(lengths.max(initial=0)) + 2)
        get_gains = cache(lambda weight: weight * discounts)

        self._lists_of = defaultdict(list)
        weights = table["weight"].to_pylist()
        sources_per_list = table["source_list"].to_pylist()
        for list_codes, weight, sources in zip(
            split_by(codes, lengths), weights, sources_per_list
        ):
            for source in sources:
                self._lists_of[source].append((list_codes, get_gains(weight)))
        # Unknown IDs have code -1, which indexes the extra sentinel slot at the end.
        self._unseen = np.ones(len(self._ids) + 1, bool)
        self._sums = np.zeros(len(self._ids) + 1)
        self._scored = EMPTY_IDS

    def fuse(self, sources: np.ndarray, seen: np.ndarray) -> ScoredIds:
        """Compute the fused scores for one owner."""
        self._sums[self._scored] = 0.0
        codes, contributions = self._earnings(sources, seen)
        np.add.at(self._sums, codes, contributions)
        # Scanning all sums is cheaper than hashing the codes, unless sums far outnumber codes.
        use_scan = len(self._sums) < 8 * len(codes)
        self._scored = np.flatnonzero(self._sums > 0) if use_scan else pd.unique(codes)
        return ScoredIds(self._ids[self._scored], self._sums[self._scored])

    def scores_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the scores of `ids` from the last `fuse` call, or 0 for IDs not in any list."""
        return self._sums[find_sorted_indices(self._ids, ids)]

    def _earnings(
        self, sources: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ranked_lists = [
            entry for source in sources.tolist() for entry in self._lists_of[source]
        ]
        if not ranked_lists:
            return EMPTY_IDS, np.empty(0)
        codes = np.concatenate(
            [list_codes for list_codes, _ in ranked_lists], dtype=np.intp
        )
        offsets = np.cumsum([0, *(len(list_codes) for list_codes, _ in ranked_lists)])

        seen_codes = find_sorted_indices(self._ids, seen)
        self._unseen[seen_codes] = False
        is_unseen = self._unseen.take(codes, mode="wrap")
        self._unseen[seen_codes] = True

        unseen_counts = np.diff(
            offsets - np.searchsorted(np.flatnonzero(~is_unseen), offsets)
        ).tolist()
        contributions = [
            gains[:count] for (_, gains), count in zip(ranked_lists, unseen_counts)
        ]
        return codes[is_unseen], np.concatenate(contributions)


class OwnerBlocks:
    """Materialized owners, hashed by a unique bigint `key` into blocks that read their own lists.

    `routes_df` maps a `source` to a `list_key` with a positive `weight`. `ranked_lists_df` either
    holds the `packed_ids` of each `list_key` in `ids`, or was written by `stage_ranked_lists`.
    `members` optionally provides every ID that can appear in a list, saving a pass over the lists.
    """

    def __init__(
        self,
        owners_df: DataFrame,
        key: str,
        routes_df: DataFrame,
        ranked_lists_df: DataFrame,
        num_blocks: int,
        members: DataFrame | None = None,
    ):
        self._owners = owners_df
        self._key = key
        self._blocks = num_blocks
        self._block = hash_to_block(key, num_blocks).alias(BLOCK_COLUMN)
        if "ids" in ranked_lists_df.columns:
            target = new_scratch_path(owners_df.sparkSession, "lists")
            addresses_df = materialize(_write_lists(ranked_lists_df, members, target))
            self._folder = target.uri
        else:
            addresses_df = ranked_lists_df
            self._folder = f"{get_input_folder(ranked_lists_df)}/{_LISTS}"
        source_addresses_df = routes_df.join(addresses_df, "list_key").drop("list_key")
        block_sources_df = owners_df.select(
            self._block, explode("sources").alias("source")
        ).distinct()
        # Materialize so that the shuffle files from these joins need not be retained during fusion.
        self._needs = materialize(block_sources_df.join(source_addresses_df, "source"))

    def apply(
        self, task: Callable[[pa.Table, ListBlock], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Apply `task` to each block of owners and return the resulting rows."""
        output_schema = arrow_schema(schema)
        folder = self._folder

        def process_block(block: pa.Table, list_refs: pa.Table) -> pa.Table:
            return rows_to_table(
                task(block, ListBlock(list_refs, folder)), output_schema
            )

        owners_df = self._owners.select("*", self._block)
        return apply_to_blocks(
            owners_df, self._needs, self._blocks, process_block, schema
        )

    def best_fused(self, k: int) -> DataFrame:
        """Return the top `k` IDs per `owner` by fused score, breaking ties by smaller ID.

        The other output columns are `rank`, `id`, `score`, `scaled` (the score normalized over all
        of the owner's scored IDs) and `candidates` (the number of those IDs).
        """
        key = self._key

        def select_top_k(block: pa.Table, list_block: ListBlock) -> Iterator[tuple]:
            fused = map(list_block.fuse, lists(block["sources"]), lists(block["seen"]))
            for owner, (ids, scores) in zip(block[key].to_pylist(), fused):
                top_k = top_k_indices(k, ids, scores)
                yield owner, len(ids), ids[top_k], scores[top_k], normalize_scores(
                    scores[top_k], among=scores
                )

        top_k_df = self.apply(
            select_top_k,
            "owner bigint, candidates bigint, "
            "id array<bigint>, score array<double>, scaled array<double>",
        )
        return explode_with_rank(top_k_df, "rank", "id", "score", "scaled")
