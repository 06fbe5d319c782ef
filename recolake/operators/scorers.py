"""Similarity measures for `matching`.

A scorer prepares one corpus block and returns a function that maps a batch of queries to a score
matrix: one row per query, one column per corpus row, and `NO_MATCH` for excluded pairs.
Dense scorers read the `vector` column; sparse scorers read `terms`, distinct within a row, and
their `weights`.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recolake.functions.scores import SCORE_DECIMALS
from recolake.operators.arrow import lengths, to_matrix, normalize_rows

ScoreFn = Callable[[pa.Table], np.ndarray]
ScorerFactory = Callable[[pa.Table], ScoreFn]
# Takes queries and their score thresholds. Returns the indices of the queries that may reach their
# threshold and, for each of those, a mask of the corpus rows guaranteed to score below it.
PrefilterFn = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]
PrefilterFactory = Callable[[pa.Table], PrefilterFn]

NO_MATCH = -np.inf


def dot_product(corpus: pa.Table) -> ScoreFn:
    """Build a dot product scorer for dense vectors."""
    vectors = to_matrix(corpus["vector"])
    return lambda queries: to_matrix(queries["vector"]) @ vectors.T


def cosine(corpus: pa.Table) -> ScoreFn:
    """Build a cosine similarity scorer for dense vectors."""
    vectors = normalize_rows(to_matrix(corpus["vector"]))
    return lambda queries: normalize_rows(to_matrix(queries["vector"])) @ vectors.T


def dot_product_screen(corpus: pa.Table) -> PrefilterFn:
    """Build a prefilter for `dot_product`."""
    return _build_prefilter(corpus, lambda rows: to_matrix(rows["vector"]))


def cosine_screen(corpus: pa.Table) -> PrefilterFn:
    """Build a prefilter for `cosine`."""
    return _build_prefilter(
        corpus, lambda rows: normalize_rows(to_matrix(rows["vector"]))
    )


def sparse_dot_product(corpus: pa.Table) -> ScoreFn:
    """Build a sparse dot product scorer backed by an inverted index.

    Only corpus rows that share a term with a query are visited, regardless of vocabulary size.
    """
    rows, terms, weights = _entries(corpus)
    vocabulary = pc.unique(terms)
    term_ids = np.asarray(pc.index_in(terms, vocabulary))
    term_order = np.argsort(term_ids, kind="stable")
    end_offsets = np.cumsum(np.bincount(term_ids))
    posting_rows = np.split(rows[term_order], end_offsets)
    posting_weights = np.split(weights[term_order], end_offsets)

    def score(queries: pa.Table) -> np.ndarray:
        scores = np.zeros((len(queries), len(corpus)))
        query_rows, query_terms, query_weights = _entries(queries)
        query_term_ids = pc.index_in(query_terms, vocabulary).to_pylist()
        for row, term_id, weight in zip(query_rows, query_term_ids, query_weights):
            if term_id is not None:
                scores[row, posting_rows[term_id]] += weight * posting_weights[term_id]
        return scores

    return score


def shared_terms(corpus: pa.Table) -> ScoreFn:
    """Build a `sparse_dot_product` scorer that excludes pairs without a positive rounded score."""
    base_score_fn = sparse_dot_product(corpus)

    def score(queries: pa.Table) -> np.ndarray:
        scores = base_score_fn(queries)
        for row in scores:
            row[:] = np.where(row > 0.5 * 10.0**-SCORE_DECIMALS, row, NO_MATCH)
        return scores

    return score


def with_exclusions(
    scorer: ScorerFactory, key: str, exclusions_col: str
) -> ScorerFactory:
    """Wrap `scorer` to exclude corpus rows whose `key` is in a query's `exclusions_col` list."""

    def build_scorer(corpus: pa.Table) -> ScoreFn:
        base_score_fn = scorer(corpus)
        keys = corpus[key].combine_chunks().dictionary_encode()
        codes = np.asarray(keys.indices)

        def score(queries: pa.Table) -> np.ndarray:
            scores = base_score_fn(queries)
            excluded_keys = pc.list_flatten(queries[exclusions_col])
            is_matched = np.asarray(
                pc.is_in(keys.dictionary, excluded_keys.combine_chunks())
            )
            matched_keys = keys.dictionary.filter(is_matched)
            columns = np.flatnonzero(is_matched[codes])
            # The extra column is a placeholder for excluded keys missing from this block.
            is_excluded = np.zeros((len(queries), len(matched_keys) + 1), bool)
            query_indices = np.repeat(
                np.arange(len(queries)), lengths(queries[exclusions_col])
            )
            is_excluded[
                query_indices, pc.index_in(excluded_keys, matched_keys).fill_null(-1)
            ] = True
            rows, positions = is_excluded[
                :, is_matched.cumsum()[codes[columns]] - 1
            ].nonzero()
            scores[rows, columns[positions]] = NO_MATCH
            return scores

        return score

    return build_scorer


def _build_prefilter(
    corpus: pa.Table, get_vectors: Callable[[pa.Table], np.ndarray]
) -> PrefilterFn:
    """Build a prefilter that multiplies in single precision, which is twice as fast.

    Each threshold is lowered by the worst-case rounding error. A query is skipped if its norm
    times the largest corpus norm (the Cauchy-Schwarz bound) is below its threshold.
    """
    f32_info = np.finfo(np.float32)
    vectors = get_vectors(corpus)
    max_norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())
    error_bound = max_norm * (vectors.shape[1] + 4) * f32_info.eps
    vectors_f32 = vectors.astype(np.float32)

    def prefilter(
        queries: pa.Table, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_vectors = get_vectors(queries)
        query_norms = np.linalg.norm(query_vectors, axis=1)
        thresholds = (
            (thresholds - error_bound * query_norms)
            .clip(f32_info.min)
            .astype(np.float32)
        )
        may_match = ~(query_norms * max_norm < thresholds)
        is_pruned = (
            query_vectors[may_match].astype(np.float32) @ vectors_f32.T
            < thresholds[may_match, None]
        )
        return np.flatnonzero(may_match), is_pruned

    return prefilter


def _entries(table: pa.Table) -> tuple[np.ndarray, pa.ChunkedArray, np.ndarray]:
    rows = np.repeat(np.arange(len(table)), lengths(table["terms"]))
    return (
        rows,
        pc.list_flatten(table["terms"]),
        np.asarray(pc.list_flatten(table["weights"])),
    )
