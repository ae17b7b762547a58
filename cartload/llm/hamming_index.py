"""Find all indexed 64-bit fingerprints within a Hamming radius of each query.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints within
distance r differ by at most r // 8 bits in at least one of their eight bytes. Each byte therefore has its own table,
and a search probes every bucket within that distance of the query's byte. There are no false negatives.
"""

from __future__ import annotations

import numpy as np

from cartload.llm.batches import lengths_to_offsets, concat_ranges

_N_BLOCKS = 8
_VALUES_PER_BLOCK = 256


class HammingIndex:
    """An index over an array of unsigned 64-bit fingerprints."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(_VALUES_PER_BLOCK)) <= radius // _N_BLOCKS
        )
        buckets = _bucket_indices(fingerprints).ravel()
        self._members = np.argsort(buckets) // _N_BLOCKS
        self._sizes = np.bincount(buckets, minlength=_N_BLOCKS * _VALUES_PER_BLOCK)
        self._starts = lengths_to_offsets(self._sizes)

    def __len__(self) -> int:
        return len(self._fingerprints)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct pairs within the radius, as indices into `queries` and the indexed fingerprints."""
        probed_buckets = (_bucket_indices(queries)[:, :, None] ^ self._flips).ravel()
        non_empty = np.flatnonzero((self._sizes > 0)[probed_buckets])
        sizes = self._sizes[probed_buckets[non_empty]]
        query_indices = np.repeat(non_empty // (_N_BLOCKS * len(self._flips)), sizes)
        candidates = self._members[
            concat_ranges(self._starts[probed_buckets[non_empty]], sizes)
        ]
        within_radius = (
            np.bitwise_count(queries[query_indices] ^ self._fingerprints[candidates])
            <= self._radius
        )
        return np.divmod(
            np.unique(
                query_indices[within_radius] * len(self) + candidates[within_radius]
            ),
            len(self),
        )


def _bucket_indices(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint8).reshape(
        -1, _N_BLOCKS
    ) + _VALUES_PER_BLOCK * np.arange(_N_BLOCKS)
