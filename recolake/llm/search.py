"""Exact top-k BM25 search on a sharded inverted index.

Shards are built map-side and store raw term counts. Corpus-wide statistics are applied at query
time, so a document's score does not depend on its shard, and merging the per-shard top-k hits
gives the exact result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
)

from recolake.errors import InvalidSettingsError
from recolake.limits import MEBIBYTE
from recolake.llm import ragged
from recolake.llm.corpus import map_text_batches, text_or_empty
from recolake.llm.terms import count_terms, build_term_vectors
from recolake.llm.wand import TopKHits, Postings, QueryBlock, search_shard
from recolake.operators.arrow import lengths
from recolake.operators.blocks import BLOCK_COLUMN, MAX_PARTITIONS
from recolake.operators.joins import broadcast_if_small, join_lookup, filter_by_keys
from recolake.operators.ranking import RangePartitionedRows, top_per_group
from recolake.sources.files import Location, resolve_task_path
from recolake.sources.scratch import Written, materialize, write_parquet, write_scratch

SHARD_BYTES = 8 * MEBIBYTE
BLOCK_QUERIES = 8192
BLOCK_TERMS = 2_000_000
# Enough tasks to balance load across cores. More would only restart from low pruning thresholds.
TILES_PER_CORE = 4

_SHARDS_SCHEMA = (
    "doc_ids array<bigint>, lengths array<int>, total_length bigint, "
    "terms array<string>, frequencies array<int>, docs array<int>, counts array<int>"
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (`k1`) and length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


class SearchIndex:
    """A reusable inverted index persisted in shared storage.

    Hits are identified by id, so rows with a null id are dropped and duplicate ids keep only the
    lexicographically greatest text. The same applies to queries. Texts without terms count
    towards the corpus statistics but never match.
    """

    def __init__(self, stored_shards: Written):
        self._stored = stored_shards

    @classmethod
    def build(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, path: str | None = None
    ) -> "SearchIndex":
        """Build the index in scratch storage, or at a new `path` that later runs can `load`."""
        shards = map_text_batches(
            _deduplicate_by_id(docs, "doc_id"),
            _build_index_shard,
            _SHARDS_SCHEMA,
            shard_bytes,
        )
        if path is None:
            return cls(write_scratch(shards, **_corpus_aggregates()))
        return cls(
            write_parquet(
                shards, Location.of(docs.sparkSession, path), **_corpus_aggregates()
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        index_uri = Location.of(spark, path).uri
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(index_uri)
        corpus_stats = shards.agg(
            *(expr.alias(name) for name, expr in _corpus_aggregates().items())
        )
        return cls(Written(shards, index_uri, corpus_stats.first().asDict()))

    def search(
        self,
        queries: DataFrame,
        k: int,
        bm25: Bm25Params = Bm25Params(),
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return the top `k` hits (`rank`, `doc_id`, `score`) for each query (`query_id`, `text`).

        The score is the sum, over every term occurrence in the query, of the IDF
        ln(1 + (N - n + 0.5) / (n + 0.5)) times the term's BM25 impact in the document. Scores are
        rounded to six decimals, and ties go to the smaller id. A hit must share a term with its
        query, so a query may return fewer than `k` hits, or none.

        Queries are deduplicated by text before searching. Otherwise a text that is heavily
        duplicated in both the queries and the documents would produce a tie for every pair.
        """
        if k < 1:
            raise InvalidSettingsError("A search must ask for at least one hit.")
        digest = unhex(sha2("text", 256))
        hashed_queries = materialize(
            _deduplicate_by_id(queries, "query_id").withColumn("digest", digest)
        )
        canonical_ids = materialize(
            hashed_queries.groupBy("digest").agg(F.min("query_id").alias("query_id"))
        )
        distinct_queries = filter_by_keys(
            hashed_queries, canonical_ids.select("query_id")
        )
        top_hits = self._best_hits(distinct_queries, k, bm25, block_queries).join(
            canonical_ids, "query_id"
        )
        hits_by_digest = materialize(top_hits.drop("query_id"))
        return join_lookup(hashed_queries.drop("text"), hits_by_digest, "digest").drop(
            "digest"
        )

    def _best_hits(
        self, queries: DataFrame, k: int, bm25: Bm25Params, block_queries: int
    ) -> DataFrame:
        """Return the top `k` hits for each query. Query ids must be unique.

        Each task holds one query block and streams through its subset of the shards, so the score
        thresholds reached in one shard prune the next.
        """
        query_vectors = write_scratch(
            build_term_vectors(queries, "query_id"),
            terms=coalesce(F.sum(size("terms")), lit(0)),
        )
        num_blocks = 1 + max(
            query_vectors.rows // block_queries,
            query_vectors.metrics["terms"] // BLOCK_TERMS,
        )
        index_uri = self._stored.uri
        corpus_stats = self._stored.metrics
        num_docs = corpus_stats["documents"] or 1
        mean_doc_length = (corpus_stats["length"] or 1) / num_docs
        file_names = sorted(
            uri.rpartition("/")[2] for uri in self._stored.frame.inputFiles()
        )
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_splits = max(
            1,
            min(
                len(file_names),
                num_cores,
                math.ceil(TILES_PER_CORE * num_cores / num_blocks),
            ),
        )

        def search_tile(block: pa.Table) -> pa.Table:
            vocabulary, query_block = _build_query_block(block, num_docs)
            top_k = TopKHits(len(block), k)
            for shard in _read_shards(
                index_uri,
                file_names[block["tile"][0].as_py() % num_splits :: num_splits],
            ):
                postings = _build_shard_postings(
                    shard, vocabulary, bm25, mean_doc_length
                )
                search_shard(query_block, postings, np.asarray(shard["doc_ids"]), top_k)
            query_indices, doc_ids, scores = top_k.ranked()
            query_ids = block["query_id"].take(query_indices)
            return pa.table({"query_id": query_ids, "doc_id": doc_ids, "score": scores})

        first_tile = col(BLOCK_COLUMN) * num_splits
        mean_terms = query_vectors.metrics["terms"] // max(1, query_vectors.rows)
        tiles = _assign_query_blocks(
            self._with_frequencies(query_vectors), num_blocks, mean_terms
        ).withColumn("tile", explode(sequence(first_tile, first_tile + num_splits - 1)))
        hits = (
            tiles.repartitionById(min(num_blocks * num_splits, MAX_PARTITIONS), "tile")
            .groupBy("tile")
            .applyInArrow(search_tile, "query_id bigint, doc_id bigint, score double")
        )
        top_hits = top_per_group(
            hits, ["query_id"], [desc("score"), "doc_id"], k, "rank"
        )
        return top_hits.select("query_id", "rank", "doc_id", "score")

    def _with_frequencies(self, query_vectors: Written) -> DataFrame:
        """Collect each query's indexed terms and their document frequencies into `entries`."""
        query_terms = query_vectors.frame.select(
            "query_id", inline(arrays_zip("terms", "counts")).alias("term", "uses")
        )
        shard_terms = inline(arrays_zip("terms", "frequencies")).alias(
            "term", "frequency"
        )
        doc_freqs = (
            self._stored.frame.select(shard_terms)
            .groupBy("term")
            .agg(F.sum("frequency").alias("frequency"))
            .join(query_terms.select("term").distinct(), "term")
        )
        entries = collect_list(struct("term", "uses", "frequency")).alias("entries")
        return (
            join_lookup(query_terms, materialize(doc_freqs), "term")
            .groupBy("query_id")
            .agg(entries)
        )


def _corpus_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the document and token counts across all shards."""
    return {"documents": F.sum(size("doc_ids")), "length": F.sum("total_length")}


def _deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the greatest text per non-null id. Only texts with duplicate ids are shuffled."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    valid_rows = df.select(col(id_column).cast("bigint"), text).dropna(subset=id_column)
    duplicates = write_scratch(
        valid_rows.groupBy(id_column).count().where("count > 1").select(id_column)
    )
    if not duplicates.rows:
        return valid_rows
    duplicate_ids = broadcast_if_small(duplicates.frame)
    deduplicated = (
        valid_rows.join(duplicate_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(F.max("text"))
    )
    return valid_rows.join(duplicate_ids, id_column, "left_anti").union(deduplicated)


def _assign_query_blocks(
    queries: DataFrame, num_blocks: int, mean_terms: int
) -> DataFrame:
    """Add `BLOCK_COLUMN`, limiting each block to about twice the mean query and term counts.

    Queries are sorted by the document frequency of their most frequent term, which clusters them
    by language. Each block then has a smaller vocabulary and skips more unrelated documents.
    """
    if num_blocks == 1:
        return queries.withColumn(BLOCK_COLUMN, lit(0))
    queries = materialize(queries)
    term_stats = transform("entries", lambda entry: entry.dropFields("term"))
    query_loads = queries.select(
        "query_id",
        array_max(term_stats)["frequency"].alias("frequency"),
        (size("entries") + mean_terms).alias("load"),
    )
    cumulative_loads = RangePartitionedRows(
        query_loads, ["frequency", "query_id"]
    ).running_total("load")
    block_id = (col("running") - col("load")) * num_blocks / col("total")
    return queries.join(
        cumulative_loads.select("query_id", block_id.cast("int").alias(BLOCK_COLUMN)),
        "query_id",
    )


def _build_index_shard(portion: pa.RecordBatch) -> list:
    """Build one shard, ordering similar documents together to tighten per-block score bounds."""
    term_counts = count_terms(portion["text"])
    doc_freqs = np.bincount(term_counts.terms, minlength=len(term_counts.vocabulary))
    doc_freq_sums = np.bincount(
        term_counts.rows,
        term_counts.counts * doc_freqs[term_counts.terms],
        len(portion),
    )
    doc_order = np.argsort(doc_freq_sums / np.maximum(term_counts.text_lengths, 1))
    doc_indices = np.argsort(doc_order)[term_counts.rows]
    posting_order = np.argsort(term_counts.terms * len(portion) + doc_indices)
    return [
        ragged.one_list(portion["doc_id"].take(doc_order)),
        ragged.one_list(term_counts.text_lengths[doc_order]),
        [term_counts.text_lengths.sum()],
        ragged.one_list(term_counts.vocabulary),
        ragged.one_list(doc_freqs),
        ragged.one_list(doc_indices[posting_order]),
        ragged.one_list(term_counts.counts[posting_order]),
    ]


def _read_shards(
    index_uri: str, file_names: list[str]
) -> Iterator[dict[str, pa.Array]]:
    filesystem, root = resolve_task_path(index_uri)
    columns = ["doc_ids", "lengths", "terms", "frequencies", "docs", "counts"]
    for file_name in file_names:
        with pq.ParquetFile(
            f"{root}/{file_name}", filesystem=filesystem, buffer_size=MEBIBYTE
        ) as reader:
            for batch in reader.iter_batches(1, columns=columns, use_threads=False):
                yield {name: batch[name].flatten() for name in columns}


def _build_query_block(block: pa.Table, num_docs: int) -> tuple[pa.Array, QueryBlock]:
    """Build a query block's vocabulary and its IDF-weighted term-to-query postings."""
    terms, term_freqs, entry_doc_freqs = pc.list_flatten(block["entries"]).flatten()
    encoded_terms = pc.dictionary_encode(terms).combine_chunks()
    term_ids = np.asarray(encoded_terms.indices)
    doc_freqs = np.zeros(len(encoded_terms.dictionary))
    doc_freqs[term_ids] = entry_doc_freqs
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    query_indices = np.repeat(
        np.arange(len(block), dtype=np.int32), lengths(block["entries"])
    )
    postings = Postings(term_ids, query_indices, np.asarray(term_freqs) * idf[term_ids])
    postings = postings.take(np.argsort(term_ids, kind="stable"))
    return encoded_terms.dictionary, QueryBlock(
        postings, len(block), doc_freqs / num_docs
    )


def _build_shard_postings(
    shard: dict[str, pa.Array],
    vocabulary: pa.Array,
    bm25: Bm25Params,
    mean_doc_length: float,
) -> Postings:
    """Return the shard's postings for `vocabulary`, with vocabulary term ids and BM25 impacts."""
    # Hash the shard's terms, the smaller side. An extra slot absorbs terms missing from the shard.
    shard_term_ids = np.asarray(pc.index_in(vocabulary, shard["terms"]).fill_null(-1))
    term_id_map = np.full(len(shard["terms"]) + 1, -1)
    term_id_map[shard_term_ids] = np.arange(len(vocabulary))
    term_ids = np.repeat(term_id_map[:-1], shard["frequencies"])
    in_vocabulary = term_ids >= 0
    doc_indices = np.asarray(shard["docs"])[in_vocabulary]
    term_freqs = np.asarray(shard["counts"])[in_vocabulary]
    impacts = bm25.impacts(
        term_freqs, np.asarray(shard["lengths"])[doc_indices] / mean_doc_length
    )
    return Postings(term_ids[in_vocabulary], doc_indices, impacts)
