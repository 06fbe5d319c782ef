"""BK-trees of 64-bit fingerprints, built and searched level by level in flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from recolake.llm import ragged

NUM_DISTANCES = 65
MAX_VISITS = 1 << 15


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """One BK-tree per bucket. A node's children are keyed by their Hamming distance to it.

    Nodes are stored in level order, roots first. A node's `edges` entry is
    `parent_index * 65 + distance`, or -1 for a root. This keeps `edges` sorted, so a node's
    children within a distance range are contiguous.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the forest. The first fingerprint to reach an unused edge becomes its node."""
        pending = np.arange(len(buckets))
        edge_keys = buckets
        nodes = edges = np.zeros(0, np.int64)
        while len(pending):
            unique_keys, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            distances = hamming_distance(
                fingerprints[pending], fingerprints[pending[first_idx][inverse]]
            )
            edge_keys = np.delete(
                (len(nodes) + inverse) * NUM_DISTANCES + distances, first_idx
            )
            edges = np.append(
                edges, unique_keys if len(nodes) else np.full(len(unique_keys), -1)
            )
            nodes = np.append(nodes, pending[first_idx])
            pending = np.delete(pending, first_idx)
        return cls(buckets[nodes], fingerprints[nodes], edges)

    def search(
        self, buckets: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-bucket (probe, fingerprint) pairs at distance 1..radius.

        By the triangle inequality, a subtree can contain a match only if its edge key is within
        `radius` of the probe's distance to the parent.
        """
        root_buckets = self.buckets[self.edges < 0]
        has_tree = np.isin(buckets, root_buckets)
        stack = [(probes[has_tree], np.searchsorted(root_buckets, buckets[has_tree]))]
        while stack:
            probes, nodes = stack.pop()
            if len(nodes) > MAX_VISITS:
                stack += zip(np.array_split(probes, 2), np.array_split(nodes, 2))
                continue
            distances = hamming_distance(probes, self.fingerprints[nodes])
            is_match = (distances > 0) & (distances <= radius)
            if is_match.any():
                yield probes[is_match], self.fingerprints[nodes[is_match]]
            min_keys = nodes * NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = nodes * NUM_DISTANCES + np.minimum(
                distances + radius, NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_keys)
            child_counts = np.searchsorted(self.edges, max_keys, side="right") - starts
            if child_counts.any():
                stack.append(
                    (
                        np.repeat(probes, child_counts),
                        ragged.concat_ranges(starts, child_counts),
                    )
                )
