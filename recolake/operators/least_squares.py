"""Alternating least squares (ALS) at scale, without a shuffle per iteration.

Spark's ALS shuffles a copy of each factor to every block that needs it, twice per iteration. Here
the ratings are shuffled once per side, into blocks of bounded size. A task refits one block: it
scans the other side's factors in shared storage, keeps those it needs, and writes its own once.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import ExitStack
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recolake.operators.arrow import to_matrix, matrix_to_list_column
from recolake.operators.blocks import BLOCK_COLUMN, MAX_PARTITIONS, estimate_num_blocks
from recolake.session import brief_shuffles
from recolake.sources.files import (
    read_from_task,
    map_or_read_from_task,
    write_from_task,
)
from recolake.sources.scratch import (
    brief_scratch,
    new_scratch_path,
    materialize,
    get_scratch_folder,
)

SIDES = ("user", "movie")

# Task memory per rating, assuming an unshared factor vector of typical rank.
_RATING_BYTES = 256
# Ratings per batch, sized so that their factor vectors fit in the CPU cache.
_SOLVE_BATCH_RATINGS = 2048
# Users or movies with more ratings than this are hot keys: their normal equations are accumulated
# during the scan instead of buffering the factors.
HELD_RATINGS = 1 << 14


class _Block(NamedTuple):
    """Ratings for a block of users or movies, ordered by ascending rating count."""

    # Rating count per user or movie, in id order.
    counts: np.ndarray
    ratings: np.ndarray
    # Global row indices of the other side's factors to buffer, and each rating's index into them.
    needed: np.ndarray
    codes: np.ndarray
    # Global row indices for the remaining (streamed) ratings, ascending within each hot key.
    passing: np.ndarray


class RatingBlocks:
    """Rows of `user`, `movie` and `rating_norm`, partitioned into blocks for reuse across fits.

    Each side's ids must be contiguous from 1; `largest_id` is the maximum across both sides.
    """

    def __init__(self, rows: DataFrame, largest_id: int):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "ratings").uri
        # Fitting reads only the blocks, so no other copy of the ratings is kept on disk.
        with brief_scratch(self._spark), brief_shuffles(self._spark):
            self._store(materialize(rows), largest_id)

    def _store(self, rows: DataFrame, largest_id: int) -> None:
        self._blocks = num_blocks = estimate_num_blocks(
            self._spark, rows.count(), _RATING_BYTES
        )
        self._stride = stride = largest_id // num_blocks + 1
        folder = self._folder

        def serialize_ratings(block: pa.Table) -> bytes:
            own_ids, other_ids = (
                block[name].to_numpy().astype(np.int64) - 1 for name in ("id", "other")
            )
            other_rows = other_ids % num_blocks * stride + other_ids // num_blocks
            return _packed(
                _build_block(
                    own_ids // num_blocks, other_rows, block["rating"].to_numpy()
                )
            )

        for side, other_side in (SIDES, SIDES[::-1]):
            ratings = rows.select(side, other_side, col("rating_norm").cast("float"))
            self._write_blocks(
                ratings.toDF("id", "other", "rating"),
                serialize_ratings,
                f"{folder}/{side}",
            )
        self._filled = {
            side: min(num_blocks, max_id)
            for side, max_id in zip(SIDES, rows.agg(*map(F.max, SIDES)).first())
        }

    def fit(
        self, start: DataFrame, rank: int, reg_param: float, iterations: Collection[int]
    ) -> dict[int, DataFrame]:
        """Run ALS and return `side`, `id` and `factors` for each positive count in `iterations`.

        `start` holds each user's `id` and initial `factors`. An iteration refits the movies first.
        """
        snapshots = {}
        scratch = get_scratch_folder(self._spark)
        cleanup = ExitStack()
        previous_folder = cleanup.enter_context(scratch.short_lived()).uri
        self._write_blocks(start, _serialize_factors, f"{previous_folder}/user")
        with cleanup:
            for iteration in range(1, max(iterations) + 1):
                # Delete intermediate factors as soon as the next iteration's are written.
                with cleanup.pop_all():
                    if iteration in iterations:
                        folder = new_scratch_path(self._spark, "factors").uri
                        snapshots[iteration] = self._read(folder, rank)
                    else:
                        folder = cleanup.enter_context(scratch.short_lived()).uri
                    self._refit(
                        "movie", "user", previous_folder, folder, rank, reg_param
                    )
                    self._refit("user", "movie", folder, folder, rank, reg_param)
                previous_folder = folder
        return snapshots

    def squared_errors(self, factors_df: DataFrame, rank: int) -> tuple[int, float]:
        """Return the rating count and the sum of squared errors, without reshuffling the ratings.

        `factors_df` holds the `factors` of every `side` and `id`.
        """
        ratings_folder = self._folder
        stride = self._stride
        num_files = self._filled["movie"]

        def compute_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id in (
                block_id for batch in batches for block_id in batch["id"].to_pylist()
            ):
                block = _deserialize_block(
                    read_from_task(f"{ratings_folder}/user/{block_id}")
                )
                users = _load_factors(f"{folder}/user/{block_id}", rank)
                movies = (
                    _load_factors(f"{folder}/movie/{i}", rank) for i in range(num_files)
                )
                sse = _sum_squared_errors(block, users, movies, stride)
                yield pa.record_batch(
                    {"ratings": [len(block.ratings)], "squares": [sse]}
                )

        with brief_scratch(self._spark), brief_shuffles(self._spark):
            folder = new_scratch_path(self._spark, "factors").uri
            for side in SIDES:
                side_df = factors_df.where(col("side") == side).select("id", "factors")
                self._write_blocks(side_df, _serialize_factors, f"{folder}/{side}")
            block_ids = self._numbers(self._filled["user"])
            block_errors = block_ids.mapInArrow(
                compute_errors, "ratings bigint, squares double"
            )
            return tuple(block_errors.agg(F.sum("ratings"), F.sum("squares")).first())

    def _refit(
        self,
        side: str,
        other_side: str,
        source: str,
        target: str,
        rank: int,
        reg_param: float,
    ) -> None:
        folder = self._folder
        stride = self._stride
        num_files = self._filled[other_side]

        def refit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id in batch["id"].to_pylist():
                    block = _deserialize_block(
                        read_from_task(f"{folder}/{side}/{block_id}")
                    )
                    other_factors = (
                        _load_factors(f"{source}/{other_side}/{i}", rank)
                        for i in range(num_files)
                    )
                    factors = _solve_factors(
                        block, other_factors, stride, rank, reg_param
                    )
                    write_from_task(f"{target}/{side}/{block_id}", factors.tobytes())
                yield batch

        self._numbers(self._filled[side]).mapInArrow(
            refit_blocks, "id bigint"
        ).collect()

    def _numbers(self, num_blocks: int) -> DataFrame:
        return self._spark.range(
            num_blocks, numPartitions=min(num_blocks, MAX_PARTITIONS)
        )

    def _write_blocks(
        self, rows: DataFrame, content: Callable[[pa.Table], bytes], folder: str
    ) -> None:
        """Partition the rows into blocks by `id` and write one file per non-empty block."""

        def write_block(block: pa.Table) -> pa.Table:
            write_from_task(
                f"{folder}/{block[BLOCK_COLUMN][0].as_py()}", content(block)
            )
            return block.select([BLOCK_COLUMN]).slice(0, 1)

        blocked_df = rows.withColumn(BLOCK_COLUMN, (col("id") - 1) % self._blocks)
        grouped = blocked_df.repartitionById(
            min(self._blocks, MAX_PARTITIONS), BLOCK_COLUMN
        ).groupBy(BLOCK_COLUMN)
        grouped.applyInArrow(write_block, f"{BLOCK_COLUMN} int").collect()

    def _read(self, folder: str, rank: int) -> DataFrame:
        num_blocks = self._blocks
        files_per_side = self._filled

        def read_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id in (
                block_id for batch in batches for block_id in batch["id"].to_pylist()
            ):
                for side in (side for side in SIDES if block_id < files_per_side[side]):
                    factors = matrix_to_list_column(
                        _load_factors(f"{folder}/{side}/{block_id}", rank)
                    )
                    ids = (
                        np.arange(len(factors), dtype=np.int32) * num_blocks
                        + block_id
                        + 1
                    )
                    yield pa.record_batch(
                        {
                            "side": pa.repeat(side, len(ids)),
                            "id": ids,
                            "factors": factors,
                        }
                    )

        return self._numbers(num_blocks).mapInArrow(
            read_factors, "side string, id int, factors array<float>"
        )


def _build_block(
    local_rows: np.ndarray, other_rows: np.ndarray, ratings: np.ndarray
) -> _Block:
    counts = np.bincount(local_rows)
    count_ranks = np.argsort(np.argsort(counts, kind="stable"))
    order = np.argsort(count_ranks[local_rows] << 32 | other_rows)
    buffered_rows, streamed_rows = np.split(
        other_rows[order], [counts[counts <= HELD_RATINGS].sum()]
    )
    index_arrays = (*np.unique(buffered_rows, return_inverse=True), streamed_rows)
    return _Block(
        counts, ratings[order], *(array.astype(np.uint32) for array in index_arrays)
    )


def _packed(block: _Block) -> bytes:
    table = pa.table(
        {
            name: matrix_to_list_column(array[None])
            for name, array in block._asdict().items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_block(content: bytes) -> _Block:
    batch = pa.ipc.open_stream(content).read_next_batch()
    return _Block(*(column.values.to_numpy() for column in batch.columns))


def _serialize_factors(block: pa.Table) -> bytes:
    return to_matrix(block.sort_by("id")["factors"]).astype(np.float32).tobytes()


def _load_factors(uri: str, rank: int) -> np.ndarray:
    return np.frombuffer(map_or_read_from_task(uri), np.float32).reshape(-1, rank)


def _solve_factors(
    block: _Block,
    other_factors: Iterable[np.ndarray],
    stride: int,
    rank: int,
    reg_param: float,
) -> np.ndarray:
    """Solve for the block's factors in id order. `other_factors` yields one matrix per file."""
    count_order = np.argsort(block.counts, kind="stable")
    counts = block.counts[count_order]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    hot_start = offsets.searchsorted(len(block.codes))
    hot_groups = [
        (
            block.passing[start - offsets[hot_start] : end - offsets[hot_start]],
            block.ratings[start:end],
        )
        for start, end in pairwise(offsets[hot_start:])
    ]

    buffer = np.empty((len(block.needed), rank), np.float32)
    gram = np.zeros((len(hot_groups), rank, rank))
    rhs = np.zeros((len(hot_groups), rank, 1))
    for file_index, factors in enumerate(other_factors):
        bounds = np.array([file_index * stride, (file_index + 1) * stride], np.uint32)
        file_slice = slice(*block.needed.searchsorted(bounds))
        factors.take(
            block.needed[file_slice] - bounds[0],
            axis=0,
            out=buffer[file_slice],
            mode="clip",
        )
        for i, (rows, ratings) in enumerate(hot_groups):
            file_slice = slice(*rows.searchsorted(bounds))
            vectors = factors.take(rows[file_slice] - bounds[0], axis=0).astype(
                np.float64
            )
            gram[i] += vectors.T @ vectors
            rhs[i] += vectors.T @ ratings[file_slice, None]

    new_factors = np.empty((len(counts), rank), np.float32)
    new_factors[count_order[hot_start:]] = _solve_ridge(
        gram, rhs, reg_param * counts[hot_start:, None]
    )[..., 0]
    for batch_start, batch_end in _batch_equal_counts(counts[:hot_start]):
        batch_slice = slice(offsets[batch_start], offsets[batch_end])
        count = counts[batch_start]
        vectors = (
            buffer.take(block.codes[batch_slice], axis=0)
            .astype(np.float64)
            .reshape(-1, count, rank)
        )
        ratings = block.ratings[batch_slice].astype(np.float64).reshape(-1, count, 1)
        # With fewer ratings than dimensions, use the equivalent dual form (one equation per rating).
        if count < rank:
            solution = vectors.mT @ _solve_ridge(
                vectors @ vectors.mT, ratings, reg_param * count
            )
        else:
            solution = _solve_ridge(
                vectors.mT @ vectors, vectors.mT @ ratings, reg_param * count
            )
        new_factors[count_order[batch_start:batch_end]] = solution[..., 0]
    return new_factors


def _sum_squared_errors(
    block: _Block,
    block_factors: np.ndarray,
    other_factors: Iterable[np.ndarray],
    stride: int,
) -> float:
    """Sum the squared errors of the block's ratings. `other_factors` yields one matrix per file."""
    count_order = np.argsort(block.counts, kind="stable")
    local_rows = np.repeat(count_order, block.counts[count_order])
    other_rows = np.concatenate([block.needed[block.codes], block.passing]).astype(
        np.int64
    )
    order = np.argsort(other_rows, kind="stable")
    other_rows = other_rows[order]
    local_rows = local_rows[order]
    ratings = block.ratings[order]
    total = 0.0
    for file_index, factors in enumerate(other_factors):
        file_start, file_end = other_rows.searchsorted(
            [file_index * stride, (file_index + 1) * stride]
        )
        for start, end in pairwise(
            [*range(file_start, file_end, _SOLVE_BATCH_RATINGS), file_end]
        ):
            pairs = (
                block_factors[local_rows[start:end]],
                factors[other_rows[start:end] - file_index * stride],
            )
            errors = (
                np.einsum("ij,ij->i", *pairs, dtype=np.float64) - ratings[start:end]
            )
            total += errors @ errors
    return total


def _batch_equal_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split ascending counts into small batches of equal values, to be solved together."""
    for start, end in pairwise([*np.unique(counts, return_index=True)[1], len(counts)]):
        yield from pairwise(
            [*range(start, end, 1 + _SOLVE_BATCH_RATINGS // counts[start]), end]
        )


def _solve_ridge(
    squares: np.ndarray, rhs: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    """Add `penalty` to the diagonals of `squares` in place and solve the batch of linear systems."""
    np.einsum("nii->ni", squares)[:] += penalty
    return np.linalg.solve(squares, rhs)
