"""Exact top-k join: find the highest-scoring corpus rows for every query row.

The corpus is stored once in shared storage. Each task holds a block of queries with their running
top-k matches, and scores the corpus against them in chunks using matrix products. Pairs are never
materialized as rows, and neither corpus copies nor partial results are shuffled. When a query
searches only part of the corpus, both sides are instead hash-partitioned into tiles, whose results
are merged.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice, repeat
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    flatten,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from recolake.functions.scores import SCORE_DECIMALS
from recolake.limits import BLOCK_BYTES, BROADCAST_BYTES, MEBIBYTE
from recolake.operators.arrow import arrow_schema, iter_slices, rows_to_table
from recolake.operators.blocks import (
    BLOCK_COLUMN,
    MAX_PARTITIONS,
    apply_to_blocks,
    hash_to_block,
    estimate_num_blocks,
)
from recolake.operators.frames import explode_with_rank
from recolake.operators.scored import EMPTY_IDS, ScoredIds
from recolake.operators.scorers import ScorerFactory, PrefilterFactory
from recolake.sources.files import get_input_folder, resolve_task_path, tasks_can_open
from recolake.sources.scratch import write_scratch

MATCHES_SCHEMA = "match_ids array<bigint>, match_scores array<double>"
MATCH_BYTES = 16
MERGE_FAN_IN = 32

# Queries per scoring batch, and scores per ranking batch (sized to fit the CPU cache).
CHUNK_QUERIES = 128
RANK_BATCH_SCORES = 1 << 16

# Minimum row length and scores per match at which pruning a row before ranking pays off.
LONG_ROW_THRESHOLD = 1 << 14
LONG_ROW_THRESHOLD_PER_MATCH = 24

# Maximum number of corpus rows scored at a time during a scan.
PIECE_ROWS = 1 << 14
# Approximate memory multiplier while a task converts and scores rows.
WORKING_COPIES = 4

# After this many corpus rows per match, few later rows enter the top k of any query in a batch.
PREFILTER_THRESHOLD = 4 * CHUNK_QUERIES

_UNRANKABLE_MESSAGE = "Scores must be numbers small enough to be ranked exactly."


class TopKMatches:
    """Accumulator for one query's top `limit` matches. Candidates may arrive in any order."""

    def __init__(self, limit: int):
        self._limit = limit
        self._ids = EMPTY_IDS
        self._costs = EMPTY_IDS
        self.bar = np.finfo(float).min

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if (
            not len(self._ids)
            and len(ids) >= LONG_ROW_THRESHOLD_PER_MATCH * self._limit
        ):
            candidates = find_top_k_candidates(scores, self._limit)
            ids, scores = ids[candidates], scores[candidates]
        (candidates,) = (~(scores < self.bar)).nonzero()
        if not len(candidates):
            return
        costs = np.rint(scores[candidates] * -(10.0**SCORE_DECIMALS))
        if not np.abs(costs).max() < 2**53:
            raise ValueError(_UNRANKABLE_MESSAGE)
        self._ids = np.concatenate([self._ids, ids[candidates]])
        self._costs = np.concatenate([self._costs, costs.astype(np.int64)])
        if len(self._ids) > 1.25 * self._limit:
            self._cut()

    def ranked(self) -> ScoredIds:
        order = np.lexsort((self._ids, self._costs))[: self._limit]
        return ScoredIds(self._ids[order], -self._costs[order] / 10.0**SCORE_DECIMALS)

    def _cut(self) -> None:
        """Prune to the top `limit` matches.

        The threshold stays below the lowest retained score, since a tie may have a smaller id.
        """
        cutoff = np.partition(self._costs, self._limit - 1)[self._limit - 1]
        better = np.flatnonzero(self._costs < cutoff)
        tied = np.flatnonzero(self._costs == cutoff)
        remaining = self._limit - len(better)
        selected = np.concatenate(
            [better, tied[np.argpartition(self._ids[tied], remaining - 1)[:remaining]]]
        )
        self._ids, self._costs = self._ids[selected], self._costs[selected]
        self.bar = -(cutoff + 1) / 10.0**SCORE_DECIMALS


@dataclass(frozen=True)
class SearchSpec:
    """Configuration for a top-k search.

    Queries have a unique `key` and corpus rows a unique bigint `id`; each is at most `row_bytes`.
    A result row has the query's key and `carry` columns, then `match_ids` and `match_scores`, best
    first. Scores are rounded to the precision used for comparison, and ties go to the smaller id.
    An optional `screener` prefilters corpus rows that cannot be in any query's top k.
    """

    scorer: ScorerFactory
    limit: int
    key: str
    row_bytes: int
    carry: Sequence[str] = ()
    screener: PrefilterFactory | None = None

    def grid(
        self, spark: SparkSession, query_rows: int, corpus_rows: int, cores: int = 1
    ) -> tuple[int, int]:
        """Return the query and corpus block counts that keep a tile within its size limit."""
        corpus_row_bytes = self.row_bytes + 8 * CHUNK_QUERIES
        corpus_blocks = estimate_num_blocks(
            spark, corpus_rows, corpus_row_bytes, cores=1
        )
        query_row_bytes = self.row_bytes + MATCH_BYTES * min(self.limit, corpus_rows)
        cores_per_block = math.ceil(cores / corpus_blocks)
        return (
            estimate_num_blocks(spark, query_rows, query_row_bytes, cores_per_block),
            corpus_blocks,
        )

    def piece_rows(self, spark: SparkSession) -> int:
        """Return the number of corpus rows a task prepares and scores at a time."""
        budget_bytes = BLOCK_BYTES.of(spark) // WORKING_COPIES
        return min(PIECE_ROWS, 1 + budget_bytes // (self.row_bytes + 8 * CHUNK_QUERIES))

    def run(self, queries: pa.Table, corpus: pa.Table) -> Iterator[ScoredIds]:
        """Yield each query's matches in one corpus block. Runs on executors."""
        if not (len(queries) and len(corpus)):
            yield from repeat(ScoredIds(EMPTY_IDS, np.empty(0)), len(queries))
            return
        corpus = corpus.sort_by("id")
        ids = corpus["id"].to_numpy()
        score_fn = self.scorer(corpus)
        for start in range(0, len(queries), CHUNK_QUERIES):
            for batch_ids, batch_scores in self._parts(
                ids, score_fn(queries.slice(start, CHUNK_QUERIES))
            ):
                for columns, scores, num_valid in zip(
                    *top_k_columns(batch_scores, self.limit)
                ):
                    yield ScoredIds(batch_ids[columns[:num_valid]], scores[:num_valid])

    def scan(
        self, queries: pa.Table, chunks: Iterable[pa.Table]
    ) -> Iterator[ScoredIds]:
        """Like `run`, but stream the corpus and prepare one chunk at a time."""
        chunks = iter(chunks)
        head = list(islice(chunks, 2))
        if len(head) == 1:
            return self.run(queries, head[0])
        accumulators = [TopKMatches(self.limit) for _ in range(len(queries))]
        rows_scanned = 0
        for chunk in chain((head.pop() for _ in range(len(head))), chunks):
            if self.screener and rows_scanned >= PREFILTER_THRESHOLD * self.limit:
                self._offer_screened(chunk.combine_chunks(), queries, accumulators)
            else:
                self._offer(chunk, queries, accumulators)
            rows_scanned += len(chunk)
        return (acc.ranked() for acc in accumulators)

    def _offer(
        self, chunk: pa.Table, queries: pa.Table, accumulators: list[TopKMatches]
    ) -> None:
        ids = chunk["id"].to_numpy()
        score_fn = self.scorer(chunk)
        score_rows = chain.from_iterable(
            map(score_fn, iter_slices(queries, CHUNK_QUERIES))
        )
        for acc, scores in zip(accumulators, score_rows):
            acc.offer(ids, scores)

    def _offer_screened(
        self, chunk: pa.Table, queries: pa.Table, accumulators: list[TopKMatches]
    ) -> None:
        """Prefilter the chunk and score the remaining candidates.

        Queries with many candidates, e.g. due to ties, fall back to scoring the full chunk.
        """
        prefilter = self.screener(chunk)
        fallback_indices = []

        def score_candidates(
            candidates: pa.Table, query_indices: Sequence[int]
        ) -> None:
            if len(query_indices):
                self._offer(
                    candidates,
                    queries.take(query_indices),
                    [accumulators[i] for i in query_indices],
                )

        for start in range(0, len(queries), CHUNK_QUERIES):
            thresholds = np.array(
                [acc.bar for acc in accumulators[start : start + CHUNK_QUERIES]]
            )
            query_indices, is_pruned = prefilter(
                queries.slice(start, CHUNK_QUERIES), thresholds
            )
            candidate_counts = len(chunk) - np.array(
                [np.count_nonzero(row) for row in is_pruned]
            )
            is_dense = candidate_counts > PIECE_ROWS // CHUNK_QUERIES
            is_sparse = (candidate_counts > 0) & ~is_dense
            score_candidates(
                chunk.take(np.flatnonzero(~is_pruned[is_sparse].all(axis=0))),
                start + query_indices[is_sparse],
            )
            fallback_indices.extend(start + query_indices[is_dense])
        score_candidates(chunk, fallback_indices)

    def _parts(
        self, ids: np.ndarray, score_matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ids and score rows to rank, batching short rows and pruning long ones."""
        if len(ids) < max(
            LONG_ROW_THRESHOLD, LONG_ROW_THRESHOLD_PER_MATCH * self.limit
        ):
            step = max(1, RANK_BATCH_SCORES // len(ids))
            yield from (
                (ids, score_matrix[row : row + step])
                for row in range(0, len(score_matrix), step)
            )
        else:
            for scores in score_matrix:
                candidates = find_top_k_candidates(scores, self.limit)
                yield ids[candidates], scores[None, candidates]


class RankingPlan(NamedTuple):
    """A query DataFrame and the function that computes its matches inside a Python task.

    Unpack it before use: a task closure can capture the function, but not the DataFrame.
    """

    queries: DataFrame
    matches: Callable[[pa.Table], Iterator[ScoredIds]]


class CorpusSource(NamedTuple):
    """A source table and the function that tasks use to convert its `columns` to corpus rows."""

    table: DataFrame
    columns: list[str]
    convert: Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class StoredCorpus:
    """A corpus in shared storage, which tasks load and search one chunk at a time."""

    search: SearchSpec
    folder: str
    files: list[str]
    piece_rows: int
    held_queries: int
    columns: list[str] | None = None
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None

    def matches(
        self, queries: pa.Table, shard: int = 0, num_shards: int = 1
    ) -> Iterator[ScoredIds]:
        """Yield each query's matches in the whole corpus or in one shard. Runs on executors."""
        for query_batch in iter_slices(queries, self.held_queries):
            yield from self.search.scan(
                query_batch, self._pieces(self.files[shard::num_shards])
            )

    def rows_of(self, ids: pa.Array) -> pa.Table:
        """Look up corpus rows by id, preserving the order of `ids`. Runs on executors."""
        matched = (
            chunk.filter(pc.is_in(chunk["id"], ids))
            for chunk in self._pieces(self.files)
        )
        rows = pa.concat_tables(matched)
        return rows.take(pc.index_in(ids, rows["id"].combine_chunks()))

    def _pieces(self, files: list[str]) -> Iterator[pa.Table]:
        filesystem, root = resolve_task_path(self.folder)
        buffer, batch_rows = [], 1 + self.piece_rows // 16
        for file in files:
            path = f"{root}/{file}"
            with pq.ParquetFile(
                path, filesystem=filesystem, buffer_size=MEBIBYTE
            ) as reader:
                batches = reader.iter_batches(
                    batch_rows, columns=self.columns, use_threads=False
                )
                for batch in filter(
                    len, map(self.convert, batches) if self.convert else batches
                ):
                    if sum(map(len, buffer)) + len(batch) > self.piece_rows:
                        yield pa.Table.from_batches(buffer)
                        buffer = []
                    buffer.append(batch)
        if buffer:
            yield pa.Table.from_batches(buffer)


def store_corpus(corpus: DataFrame, search: SearchSpec) -> StoredCorpus:
    """Write the corpus to the scratch folder, to be searched within the block size limit."""
    stored = write_scratch(corpus)
    return _open_stored_corpus(stored.uri, stored.frame, search)


def _open_corpus_in_place(
    origin: CorpusSource, search: SearchSpec
) -> StoredCorpus | None:
    """Open the corpus without copying it, if its table is a plain Parquet folder tasks can read."""
    table = origin.table
    folder = get_input_folder(origin.table)
    is_parquet = all(uri.endswith(".parquet") for uri in table.inputFiles())
    if not (folder and is_parquet and tasks_can_open(folder)):
        return None
    if not table.sameSemantics(
        table.sparkSession.read.schema(table.schema).parquet(folder)
    ):
        return None
    stored = _open_stored_corpus(folder, table, search)
    return replace(stored, columns=origin.columns, convert=origin.convert)


def _open_stored_corpus(
    folder: str, stored_df: DataFrame, search: SearchSpec
) -> StoredCorpus:
    budget_bytes = BLOCK_BYTES.of(stored_df.sparkSession) // WORKING_COPIES
    return StoredCorpus(
        search,
        folder,
        files=sorted(unquote(uri.rpartition("/")[2]) for uri in stored_df.inputFiles()),
        piece_rows=search.piece_rows(stored_df.sparkSession),
        held_queries=1
        + budget_bytes // (search.row_bytes + MATCH_BYTES * search.limit),
    )


def find_top_matches(
    queries: DataFrame,
    corpus: DataFrame,
    search: SearchSpec,
    query_rows: int,
    corpus_rows: int,
    in_corpus: bool = False,
    origin: CorpusSource | None = None,
) -> DataFrame:
    """Search the whole corpus and return one row per query. Row counts may be upper bounds.

    The corpus is sharded across tasks only when there are too few queries to use all cores.
    With `in_corpus`, queries need only their id as the key, plus the `carry` columns. Tasks read
    the other columns from the stored corpus to avoid shuffling them. If `origin` is a stored
    table, the corpus is read directly from it.
    """
    spark = queries.sparkSession
    stored = (origin and _open_corpus_in_place(origin, search)) or store_corpus(
        corpus, search
    )
    row_bytes = search.row_bytes + MATCH_BYTES * min(search.limit, corpus_rows)
    num_blocks = estimate_num_blocks(spark, query_rows, row_bytes)
    num_tasks = min(spark.sparkContext.defaultParallelism, MAX_PARTITIONS)
    num_shards = max(1, min(len(stored.files), num_tasks // num_blocks))
    passthrough_cols = [search.key, *search.carry, BLOCK_COLUMN]
    match_schema = arrow_schema(MATCHES_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = pa.Table.from_batches([batch])
            query_table = stored.rows_of(batch[search.key]) if in_corpus else block
            matches = stored.matches(
                query_table, block[BLOCK_COLUMN][0].as_py() % num_shards, num_shards
            )
            for labels in iter_slices(block.select(passthrough_cols), CHUNK_QUERIES):
                yield from _build_match_table(
                    labels, islice(matches, len(labels)), match_schema
                ).to_batches()

    first_block = hash_to_block(search.key, num_blocks) * num_shards
    blocked_df = queries.withColumn(
        BLOCK_COLUMN, explode(sequence(first_block, first_block + num_shards - 1))
    )
    blocked_df = blocked_df.repartitionById(
        min(num_blocks * num_shards, MAX_PARTITIONS), BLOCK_COLUMN
    )
    schema = StructType(
        [
            *blocked_df.select(*passthrough_cols).schema,
            *StructType.fromDDL(MATCHES_SCHEMA),
        ]
    )
    return merge_matches(
        blocked_df.mapInArrow(search_partition, schema), search, num_shards
    )


def ranking(
    queries: DataFrame, corpus: DataFrame, search: SearchSpec, corpus_rows: int
) -> RankingPlan:
    """Plan a deferred `find_top_matches` for a Python task that only reduces the match lists.

    The search runs inside that downstream task, so the long lists are never transferred.
    """
    spark = queries.sparkSession
    if corpus_rows * search.row_bytes * WORKING_COPIES < BROADCAST_BYTES.of(spark):
        broadcast_corpus = spark.sparkContext.broadcast(corpus.toArrow())
        return RankingPlan(
            queries, lambda block: search.run(block, broadcast_corpus.value)
        )
    return RankingPlan(queries, store_corpus(corpus, search).matches)


def score_tiles(
    queries: DataFrame, corpus: DataFrame, search: SearchSpec, num_tasks: int
) -> DataFrame:
    """Return one row of partial matches per query and tile, for `merge_matches`.

    Rows of both DataFrames identify their grid by `first_tile`, `query_blocks` and `corpus_blocks`.
    Each query is scored against the corpus rows in the same grid.
    """
    first_tile = col("first_tile")
    height = col("query_blocks")
    width = col("corpus_blocks")
    row_start = first_tile + hash_to_block(search.key, height) * width
    column_start = first_tile + hash_to_block("id", width)
    grid_row = sequence(row_start, row_start + width - 1)
    grid_column = sequence(column_start, column_start + (height - 1) * width, width)
    grid_fields = ("first_tile", "query_blocks", "corpus_blocks")
    queries = queries.withColumn(BLOCK_COLUMN, explode(grid_row)).drop(*grid_fields)
    corpus = corpus.withColumn(BLOCK_COLUMN, explode(grid_column)).drop(*grid_fields)
    passthrough_cols = [search.key, *search.carry, BLOCK_COLUMN]
    match_schema = arrow_schema(MATCHES_SCHEMA)
    chunk_rows = search.piece_rows(queries.sparkSession)

    def score_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        matches = search.scan(query_block, iter_slices(corpus_block, chunk_rows))
        batches = list(
            iter_slices(query_block.select(passthrough_cols), CHUNK_QUERIES)
        ) or [query_block.select(passthrough_cols)]
        return pa.concat_tables(
            _build_match_table(labels, islice(matches, len(labels)), match_schema)
            for labels in batches
        )

    schema = StructType(
        [*queries.select(*passthrough_cols).schema, *StructType.fromDDL(MATCHES_SCHEMA)]
    )
    return apply_to_blocks(queries, corpus, num_tasks, score_tile, schema)


def merge_matches(
    partial_df: DataFrame, search: SearchSpec, lists_per_query: int
) -> DataFrame:
    """Merge each query's partial match lists into one, using a tree merge with bounded fan-in."""
    match_lists = collect_list(struct("match_ids", "match_scores")).alias("_lists")
    pairs = zip_with(
        flatten("_lists.match_scores"),
        flatten("_lists.match_ids"),
        lambda score, id_: struct((-score).alias("cost"), id_.alias("id")),
    )
    while lists_per_query > 1:
        lists_per_query = math.ceil(lists_per_query / MERGE_FAN_IN)
        partial_df = (
            partial_df.groupBy(
                search.key, (col(BLOCK_COLUMN) % lists_per_query).alias(BLOCK_COLUMN)
            )
            .agg(match_lists, *(first(name).alias(name) for name in search.carry))
            .withColumn("_best", F.slice(sort_array(pairs), 1, search.limit))
            .withColumn("match_ids", col("_best.id"))
            .withColumn("match_scores", transform("_best.cost", lambda cost: -cost))
            .drop("_lists", "_best")
        )
    return partial_df.drop(BLOCK_COLUMN)


def explode_matches(matches: DataFrame, rank: str, id_: str, score: str) -> DataFrame:
    """Explode to one row per match, with its 1-based rank, id and score in the named columns."""
    renamed_df = matches.withColumnsRenamed({"match_ids": id_, "match_scores": score})
    return explode_with_rank(renamed_df, rank, id_, score)


def find_top_k_candidates(scores: np.ndarray, limit: int) -> np.ndarray:
    """Return a small set of indices guaranteed to contain the top `limit` scores and all ties.

    Expects many more than `limit` scores, which are split into groups. At least `limit` scores
    reach the `limit`-th largest group maximum, so anything ranking below it can be pruned.
    """
    num_groups = max(4 * limit, math.isqrt(len(scores)))
    group_maxima = (
        scores[: len(scores) - len(scores) % num_groups]
        .reshape(-1, num_groups)
        .max(axis=0)
    )
    threshold = np.partition(group_maxima, -limit)[-limit] - 2 * 10.0**-SCORE_DECIMALS
    return np.flatnonzero(~(scores < threshold))


def top_k_columns(
    scores: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top columns and rounded scores, best first, and its valid match count.

    Score and column are packed into one integer, so a single partial sort breaks ties exactly.
    `scores` is overwritten in place.
    """
    width = scores.shape[1]
    column_bits = width.bit_length()
    no_match_cost = 1 << (62 - column_bits)
    costs = np.rint(
        np.multiply(scores, -(10.0**SCORE_DECIMALS), out=scores), out=scores
    )
    if not costs.min() > -no_match_cost:
        raise ValueError(_UNRANKABLE_MESSAGE)
    packed = np.minimum(costs, no_match_cost, out=costs).astype(np.int64)
    packed <<= column_bits
    packed |= np.arange(width)
    if 2 * limit < width:
        packed.partition(limit - 1, axis=1)
        packed = packed[:, :limit]
    packed = np.sort(packed, axis=1)[:, :limit]
    costs = packed >> column_bits
    num_valid = np.count_nonzero(costs < no_match_cost, axis=1)
    return packed & ((1 << column_bits) - 1), -costs / 10.0**SCORE_DECIMALS, num_valid


def _build_match_table(
    labels: pa.Table, matches: Iterable[ScoredIds], schema: pa.Schema
) -> pa.Table:
    match_table = rows_to_table(matches, schema)
    return pa.table(
        [*labels.columns, *match_table.columns], [*labels.column_names, *schema.names]
    )
