"""Link 64-bit fingerprints within a Hamming distance threshold, using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). Split the bits into a
ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment from which the first l
segments differ in at most l * d / m bits, for every l. With m = 2d + 1 the first two must be equal, so they serve as
the bucket key for the shuffle. Longer chains then prune each bucket's candidate pairs before the full comparison.

Fingerprints in an oversized bucket share its key bits, so applying the same principle to a ring of the remaining bits
splits the bucket without losing any edges. This bounds the size of every group that a task compares pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm.batches import Batches, map_batches
from cartload.operators.frames import union_all
from cartload.sources.scratch import materialize, materialize_with_metric

BUCKET_SIZE = 1_024

_ALL_BITS_MASK = (1 << 64) - 1
_BUCKET_KEY = ["chain", "shared_bits"]


@dataclass(frozen=True)
class Chain:
    """Consecutive ring segments from a given starting segment. `masks[l - 1]` covers the first l segments."""

    masks: Sequence[int]

    @property
    def open_bits(self) -> int:
        """Mask of the bits that can still differ within one of this chain's buckets."""
        return self.masks[-1] ^ self.masks[1]


def build_ring_chains(open_bits: int, max_distance: int) -> list[Chain]:
    """Split the bits set in `open_bits` into a ring of segments and return one chain per starting segment."""
    bits = [1 << bit for bit in range(64) if open_bits >> bit & 1]
    n_segments = 2 * max_distance + 1
    segments = [
        sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
        for i in range(n_segments)
    ]
    return [
        Chain(list(accumulate(segments[start:] + segments[:start])))
        for start in range(n_segments)
    ]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all `fingerprint` pairs within `max_distance` bits.

    The input must be deduplicated and materialized. `bucket_size` trades shuffles against comparisons and does not
    affect the connected components.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    if max_distance == 0:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b").limit(0)
    # A bucket above this size has at least one unconstrained bit per segment, so every split makes progress.
    bucket_size = max(bucket_size, 4**max_distance)
    members = fingerprints.select(F.lit(0).alias("ring"), "fingerprint")
    rings = {0: _ALL_BITS_MASK}
    edge_dfs = []
    while True:
        entries, chains = _assign_buckets(members, rings, max_distance)
        oversized = (
            entries.groupBy(*_BUCKET_KEY)
            .count()
            .filter(F.col("count") > bucket_size)
            .select(*_BUCKET_KEY)
        )
        skewed_keys, skewed_chain_ids = materialize_with_metric(
            oversized, F.collect_set("chain")
        )
        edge_dfs.append(
            _find_bucket_edges(
                entries.join(skewed_keys, _BUCKET_KEY, "left_anti"),
                chains,
                max_distance,
            )
        )
        if not skewed_chain_ids:
            return union_all(edge_dfs)
        members = materialize(
            entries.join(skewed_keys, _BUCKET_KEY, "left_semi").selectExpr(
                "chain AS ring", "fingerprint"
            )
        )
        rings = {
            chain_id: chains[chain_id].open_bits
            for chain_id in sorted(skewed_chain_ids)
        }


def _assign_buckets(
    members: DataFrame, rings: Mapping[int, int], max_distance: int
) -> tuple[DataFrame, list[Chain]]:
    """Assign each fingerprint to one bucket per chain of its ring. The `chain` column indexes the returned list."""
    chains, map_entries = [], []
    for ring_id, open_bits in rings.items():
        chain_structs = []
        for chain in build_ring_chains(open_bits, max_distance):
            mask = np.uint64(_ALL_BITS_MASK ^ chain.open_bits).astype(np.int64)
            chain_structs.append(
                f"named_struct('chain', {len(chains)}L, 'mask', {mask}L)"
            )
            chains.append(chain)
        map_entries.append(f"{ring_id}, array({', '.join(chain_structs)})")
    entries = members.selectExpr(
        "fingerprint", f"inline(map({', '.join(map_entries)})[ring])"
    )
    return (
        entries.selectExpr("chain", "fingerprint & mask AS shared_bits", "fingerprint"),
        chains,
    )


def _find_bucket_edges(
    entries: DataFrame, chains: Sequence[Chain], max_distance: int
) -> DataFrame:
    masks = np.array([chain.masks for chain in chains], np.uint64)

    def find_partition_edges(batches: Batches) -> Batches:
        for buckets in _iter_complete_buckets(batches):
            yield _pairs_to_star_edges(_find_close_pairs(buckets, masks, max_distance))

    return map_batches(
        entries.repartition(*_BUCKET_KEY).sortWithinPartitions(*_BUCKET_KEY),
        find_partition_edges,
        "a long, b long",
    )


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield sorted entries as arrays of shape (3, n), never splitting a bucket across arrays."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.argmax((entries[:2] == entries[:2, -1:]).all(axis=0))
        yield entries[:, :last_bucket_start]
        buffered = entries[:, last_bucket_start:]
    yield buffered


def _find_close_pairs(
    entries: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return same-bucket pairs within every chain prefix's distance bound. The longest is the full Hamming check."""
    chain_ids, shared_bits, fingerprints = entries
    has_next = np.append(
        (chain_ids[1:] == chain_ids[:-1]) & (shared_bits[1:] == shared_bits[:-1]), False
    )
    left_indices = np.flatnonzero(has_next)
    pairs = [np.empty((2, 0), np.int64)]
    n_segments = masks.shape[1]
    for offset in count(1):
        if not len(left_indices):
            return np.hstack(pairs)
        candidates = left_indices
        diff_bits = (
            fingerprints[left_indices] ^ fingerprints[left_indices + offset]
        ).view(np.uint64)
        for length in range(3, n_segments + 1):
            distances = np.bitwise_count(
                diff_bits & masks[chain_ids[candidates], length - 1]
            )
            within_bound = distances <= length * max_distance // n_segments
            candidates = candidates[within_bound]
            diff_bits = diff_bits[within_bound]
        pairs.append(fingerprints[np.stack([candidates, candidates + offset])])
        left_indices = left_indices[has_next[left_indices + offset]]


def _pairs_to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to one edge from each non-root fingerprint to the minimum of its connected component."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"a": nodes[leaves], "b": nodes[roots[leaves]]})
