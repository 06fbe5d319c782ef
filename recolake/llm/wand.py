"""Run block-max WAND for a batch of queries on one shard of an inverted index.

Long posting lists are split into blocks at the same document boundaries, with a maximum impact per
block; a short list has one maximum for all its postings. All queries scan the blocks together, each
using its current k-th best score as its threshold. A query skips a block if the sum of its term
maxima is below the threshold. Otherwise, its short-list postings in the block tighten the upper
bound for each document. Documents whose bound still reaches the threshold are the pivots. Long
lists are read only for queries and documents with a pivot, in two passes: a rounded-up float32 pass
gives a final, very tight upper bound, then the remaining candidates are scored exactly.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from recolake.llm import ragged

BLOCK_DOCS = 256
# Number of queries scored against a block at once, sized so their weights fit in the CPU cache.
QUERY_BATCH_SIZE = 512
# A posting list is long if its term matches more than this fraction of all query-document pairs.
LONG_LIST_DOC_FRACTION = 0.003
MAX_LONG_LISTS = 2048
# Scores are rounded before ranking so that summation order does not affect tie-breaking.
SCORE_DECIMALS = 6

# Covers the worst-case float32 rounding error of a sum over all long lists.
_ROUNDING_SAFETY_FACTOR = 1 + (MAX_LONG_LISTS + 2) * float(np.finfo(np.float32).eps)


class Postings(NamedTuple):
    """Weighted postings sorted by term. `owners` holds document or query indices."""

    terms: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> "Postings":
        return Postings(*(column.take(indices) for column in self))

    def where(self, mask: np.ndarray) -> "Postings":
        return self.take(np.flatnonzero(mask))


class TopKHits:
    """The running top `k` documents for each query, ranked by score with ties broken by id."""

    def __init__(self, num_queries: int, k: int):
        self.k = k
        self.pairs_scored = 0
        self._top_scores = np.zeros((num_queries, k))
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def thresholds(self) -> np.ndarray:
        """Return the score to exceed to enter each query's top k or tie with its k-th hit."""
        return np.maximum(self._top_scores[:, 0] - 10.0**-SCORE_DECIMALS, 0)

    def offer(
        self, query_ids: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k from a score matrix with a row per query and a column per document."""
        self.pairs_scored += scores.size
        improved = scores.max(axis=1) > self.thresholds()[query_ids]
        query_ids = query_ids[improved]
        scores = scores[improved]
        merged_scores = np.hstack([self._top_scores[query_ids], scores])
        self._top_scores[query_ids] = np.partition(merged_scores, -self.k)[:, -self.k :]
        rows, columns = np.nonzero(scores > self.thresholds()[query_ids, None])
        rounded = scores[rows, columns].round(SCORE_DECIMALS)
        self._found.append((query_ids[rows], doc_ids[columns], rounded))
        if sum(len(hits[0]) for hits in self._found) > 4 * self._top_scores.size:
            self.ranked()

    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune hits to the top k and return their query indices, document ids and scores."""
        query_ids, doc_ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((doc_ids, -scores, query_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        top_indices = order[ranks < self.k]
        self._found = [
            (query_ids[top_indices], doc_ids[top_indices], scores[top_indices])
        ]
        return self._found[0]


class QueryBlock:
    """A batch of queries, preprocessed once and reused across shards.

    `doc_fractions` is the fraction of corpus documents containing each term. Weights of terms with
    long posting lists are stored in a dense matrix, and the rest in a term-to-query inverted index.
    """

    def __init__(self, postings: Postings, size: int, doc_fractions: np.ndarray):
        self.size = size
        term_costs = (
            np.bincount(postings.terms, minlength=len(doc_fractions)) * doc_fractions
        )
        long_terms = np.flatnonzero(term_costs > LONG_LIST_DOC_FRACTION * size)
        long_terms = long_terms[np.argsort(-term_costs[long_terms])[:MAX_LONG_LISTS]]
        self._width = len(long_terms)
        self._columns = np.full(len(doc_fractions), -1, np.int16)
        self._columns[long_terms] = np.arange(self._width)
        self.long_weights, self._short = self.divide(postings, size)
        self.upper_weights = (self.long_weights * _ROUNDING_SAFETY_FACTOR).astype(
            np.float32
        )

        self._askers = np.bincount(self._short.terms, minlength=len(doc_fractions))
        self._asker = np.dtype(
            [("weight", np.float64), ("query", np.min_scalar_type(size))]
        )
        packed = np.rec.fromarrays(
            [self._short.weights, self._short.owners], dtype=self._asker
        )
        self._packed = ragged.as_bytes(packed, self._askers)

    def divide(
        self, postings: Postings, num_owners: int
    ) -> tuple[np.ndarray, Postings]:
        """Split postings into a dense long-list matrix (a row per owner) and the short lists."""
        is_long = self._columns.take(postings.terms) >= 0
        long_postings = postings.where(is_long)
        matrix = np.zeros((num_owners, self._width))
        matrix[long_postings.owners, self._columns.take(long_postings.terms)] = (
            long_postings.weights
        )
        return matrix, postings.where(~is_long)

    def short_bounds(self, postings: Postings) -> np.ndarray:
        """Return an upper bound on these short lists' contribution to each query's score."""
        max_impacts = np.zeros(len(self._askers))
        np.maximum.at(max_impacts, postings.terms, postings.weights)
        contributions = max_impacts.repeat(self._askers)
        contributions *= self._short.weights
        return np.bincount(self._short.owners, contributions, self.size)

    def short_scores(self, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Return each query's partial score from one document's short-list postings.

        Documents are scored one at a time so that the accumulators fit in the CPU cache.
        """
        query_postings = np.frombuffer(
            b"".join(self._packed.take(terms).tolist()), self._asker
        )
        contributions = impacts.repeat(self._askers.take(terms))
        contributions *= query_postings["weight"]
        return np.bincount(query_postings["query"], contributions, self.size)


def search_shard(
    queries: QueryBlock, shard: Postings, doc_ids: np.ndarray, top_hits: TopKHits
) -> None:
    """Add a shard's hits to `top_hits`. The shard must hold only query terms, with the same ids."""
    long_impacts, short_postings = queries.divide(shard, len(doc_ids))
    downcast_owners = short_postings.owners.astype(np.min_scalar_type(len(doc_ids)))
    short_postings = short_postings.take(np.argsort(downcast_owners, kind="stable"))
    doc_offsets = np.searchsorted(
        short_postings.owners, np.arange(len(doc_ids) + 1)
    ).tolist()

    starts = range(0, len(doc_ids), BLOCK_DOCS)
    block_maxima = np.array(
        [long_impacts[start : start + BLOCK_DOCS].max(axis=0) for start in starts]
    )
    block_bounds = block_maxima @ queries.long_weights.T
    short_bounds = queries.short_bounds(short_postings)
    score_buffer = np.empty((BLOCK_DOCS, queries.size))
    for start, bounds in zip(starts, block_bounds):
        thresholds = top_hits.thresholds()
        score_gaps = thresholds - bounds
        if not (short_bounds > score_gaps).any():
            continue
        partial_scores = score_buffer[: len(doc_ids) - start]
        for row, (lo, hi) in zip(
            partial_scores, pairwise(doc_offsets[start : start + BLOCK_DOCS + 1])
        ):
            row[:] = queries.short_scores(
                short_postings.terms[lo:hi], short_postings.weights[lo:hi]
            )
        block = slice(start, start + BLOCK_DOCS)
        impacts = long_impacts[block]
        max_partial = partial_scores.max(axis=0)
        impacts_f32 = impacts.astype(np.float32)
        is_candidate = np.zeros(queries.size, bool)
        for batch in _batch_query_indices(max_partial > score_gaps):
            upper_bounds = impacts_f32 @ queries.upper_weights.take(batch, axis=0).T
            unpruned = np.flatnonzero(
                upper_bounds.max(axis=0) + max_partial[batch] > thresholds[batch]
            )
            batch = batch[unpruned]
            upper_bounds = upper_bounds.take(unpruned, axis=1)
            is_candidate[batch] = (
                upper_bounds + partial_scores.take(batch, axis=1)
            ).max(axis=0) > thresholds[batch]
        for batch in _batch_query_indices(is_candidate):
            scores = impacts @ queries.long_weights.take(batch, axis=0).T
            scores += partial_scores.take(batch, axis=1)
            top_hits.offer(batch, doc_ids[block], scores.T)


def _batch_query_indices(mask: np.ndarray) -> list[np.ndarray]:
    """Split the indices of the queries selected by `mask` into scoring batches."""
    indices = np.flatnonzero(mask)
    return [
        indices[i : i + QUERY_BATCH_SIZE]
        for i in range(0, len(indices), QUERY_BATCH_SIZE)
    ]
