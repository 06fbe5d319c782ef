"""NumPy helpers for one entity's scored ids in a Python task, consistent with `functions.scores`."""

from typing import NamedTuple

import numpy as np

from recolake.functions.scores import MIN_DEVIATION, SCORE_DECIMALS, Z_LIMIT

EMPTY_IDS = np.empty(0, np.int64)


class ScoredIds(NamedTuple):
    """Distinct ids and their scores."""

    ids: np.ndarray
    scores: np.ndarray


def normalize_scores(scores: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Scale scores to [0, 1] using the sigmoid of their clipped z-scores relative to `among`."""
    count = max(len(among), 1)
    mean = among.sum() / count
    stddev = np.linalg.norm(among - mean) / count**0.5
    if stddev < MIN_DEVIATION:
        return np.full(len(scores), 0.5)
    z = (scores - mean) / stddev
    return 1 / (1 + np.exp(-z.clip(-Z_LIMIT, Z_LIMIT)))


def top_k_indices(limit: int, ids: np.ndarray, *scores: np.ndarray) -> np.ndarray:
    """Return the indices of the top `limit` entries, sorted by each score descending, then by id."""
    primary_scores = scores[0].round(SCORE_DECIMALS)
    threshold = (
        np.partition(primary_scores, -limit)[-limit] if len(ids) > limit else -np.inf
    )
    candidates = np.flatnonzero(primary_scores >= threshold)
    sort_keys = [
        -values[candidates].round(SCORE_DECIMALS) for values in reversed(scores)
    ]
    return candidates[np.lexsort([ids[candidates], *sort_keys])[:limit]]


def find_sorted_indices(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in the ascending array `sorted_ids`, or -1 if it is absent."""
    if not len(sorted_ids):
        return np.full(len(ids), -1)
    indices = sorted_ids.searchsorted(ids)
    return np.where(sorted_ids.take(indices, mode="clip") == ids, indices, -1)
