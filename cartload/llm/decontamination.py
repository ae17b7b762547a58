"""Detect documents that contain an exact or near copy of an evaluation benchmark item.

An item-length window slides over each document one word at a time. Its SimHash is looked up in an index of items of
that length, and each candidate within the Hamming radius is verified by the weighted Jaccard similarity of the two
shingle multisets. Shingles shared by many items are down-weighted, so benchmark boilerplate contributes little.

Words are alphanumeric runs, compared case-insensitively after NFKC normalization; shingles are compared by 64-bit hash.
Windows with too many shingles absent from the benchmark cannot match any item and are pruned before fingerprinting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartload.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from cartload.llm.corpus import DOC_KEY, doc_key, drop_documents, sanitize_text
from cartload.llm.hamming_index import HammingIndex
from cartload.llm.shingles import hash_shingles
from cartload.operators.frames import join_summary, union_all
from cartload.sources.scratch import materialize

_MAX_WEIGHT = 100
_FRACTION_SCALE = 10_000
_FILTER_BITS = 22
_CELLS_PER_CHUNK = 1 << 16
_SEARCH_SLICE_BYTES = 2 << 20
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("similarity", pa.float64()),
            ("first_word", pa.int64()),
        ]
    )
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    An exact copy has the same fingerprint as the item and is always found. A window with similarity 0.8 differs by 10
    bits on average, so the default radius covers nearly all of those too. The benchmark is indexed in blocks of at most
    `block_shingles` shingles (or one oversized item) to bound the broadcast size. The corpus is scanned once per block.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    block_shingles: int = 2_000_000


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `DOC_KEY`, `item_id`, and the best window's `similarity` and `first_word` for each row-item match.

    `benchmark` must have `item_id` and `text` columns. Texts that are null or have no words never match. A document
    shorter than an item is compared in full. A text shorter than one shingle is treated as a single shingle, so it
    matches only that exact word sequence, not every document containing it. Ties go to the earliest window.
    """

    def search_block(block: Sequence[Row]) -> DataFrame:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(block, config)
        )
        matches = map_texts(
            sanitize_text(),
            lambda texts: broadcast_index.value.search(texts),
            _MATCHES_TYPE,
        )
        block_matches = materialize(
            docs.select(doc_key(), F.inline_outer(matches)).filter(
                "similarity IS NOT NULL"
            )
        )
        broadcast_index.unpersist()
        return block_matches

    items = _compute_shingle_weights(benchmark, config.shingle_words)
    return union_all(map(search_block, _iter_item_blocks(items, config.block_shingles)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched `item_ids` and maximum `similarity` per row, including duplicates.

    Clean documents have empty `item_ids` and similarity 0. Items with a null id set the flag but are not listed.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(DOC_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_summary(docs.select(doc_key()), matches_by_doc, [DOC_KEY]).select(
        f"{DOC_KEY}.doc_id",
        F.isnotnull("similarity").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns. An empty benchmark drops nothing."""
    return drop_documents(docs, find_benchmark_matches(docs, benchmark, config))


class _ItemIndex:
    """Search index for a block of benchmark items, with shingle weights and fingerprints grouped by item length."""

    def __init__(self, items: Sequence[Row], config: MatchConfig) -> None:
        self._matching = config
        self._item_ids = [item.item_id for item in items]
        self._shingles = np.fromiter(
            chain.from_iterable(item.shingles for item in items), np.int64
        ).view(np.uint64)
        weights = np.fromiter(
            chain.from_iterable(item.weights for item in items), np.int64
        )
        lengths = np.array([len(item.shingles) for item in items], np.int64)
        self._offsets = starts = lengths_to_offsets(lengths)

        self._known, first_indices = np.unique(self._shingles, return_index=True)
        self._weights = weights[first_indices]
        self._may_be_known = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_known[_filter_slots(self._known)] = True

        self._by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            chunks = _iter_chunks(starts[item_indices], length)
            fingerprints = np.concatenate(
                [
                    _compute_window_simhashes(
                        self._shingles, weights, chunk, chunk + length
                    )
                    for chunk in chunks
                ]
            )
            self._by_length[length] = item_indices, HammingIndex(
                fingerprints, config.radius
            )

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, float, int]]]:
        """Return each text's matches as (item id, similarity, start word) tuples, using the best window per item."""
        return [
            matches
            for part in slice_by_bytes(texts, _SEARCH_SLICE_BYTES)
            for matches in self._search_slice(texts[part])
        ]

    def _search_slice(
        self, texts: pa.Array
    ) -> list[list[tuple[int | None, float, int]]]:
        shingles, offsets = hash_shingles(texts, self._matching.shingle_words)
        weights, is_known = self._weigh(shingles)
        best: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(texts))]
        for length, starts, stops, text_indices in self._windows(
            weights, is_known, offsets
        ):
            item_indices, index = self._by_length[length]
            for chunk in _iter_chunks(np.arange(len(starts)), max(length, len(index))):
                windows, candidates = index.search(
                    _compute_window_simhashes(
                        shingles, weights, starts[chunk], stops[chunk]
                    )
                )
                for window, item in zip(
                    chunk[windows], item_indices[candidates].tolist()
                ):
                    span = slice(starts[window], stops[window])
                    text_idx = text_indices[window]
                    similarity = self._similarity(shingles[span], item)
                    if (
                        similarity >= self._matching.min_similarity
                        and similarity > best[text_idx].get(item, (0, 0))[0]
                    ):
                        best[text_idx][item] = similarity, int(
                            span.start - offsets[text_idx]
                        )
        return [
            [(self._item_ids[item], *match) for item, match in matches.items()]
            for matches in best
        ]

    def _weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's weight and whether it is in the index. Unknown shingles get the maximum weight."""
        weights = np.full(len(shingles), _MAX_WEIGHT)
        is_known = np.zeros(len(shingles), bool)
        candidates = np.flatnonzero(self._may_be_known[_filter_slots(shingles)])
        positions = self._known[:-1].searchsorted(shingles[candidates])
        is_known[candidates] = self._known[positions] == shingles[candidates]
        weights[is_known] = self._weights[positions[is_known[candidates]]]
        return weights, is_known

    def _windows(
        self, weights: np.ndarray, is_known: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each item length with the starts, stops and text indices of its candidate windows.

        The fraction of a window's weight from known shingles is an upper bound on its similarity. `surplus` is a prefix
        sum of known weight above the required fraction, so a window qualifies if `surplus[stop] >= surplus[start]`.
        """
        threshold = int(self._matching.min_similarity * _FRACTION_SCALE)
        surplus = lengths_to_offsets(
            weights * np.where(is_known, _FRACTION_SCALE - threshold, -threshold)
        )
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        starts = np.flatnonzero(suffix_max[1:] >= surplus[:-1])
        for length in self._by_length:
            text_indices = offsets.searchsorted(starts, side="right") - 1
            stops = np.minimum(starts + length, offsets[text_indices + 1])
            is_valid = (stops - starts == length) | (starts == offsets[text_indices])
            is_candidate = is_valid & (surplus[stops] >= surplus[starts])
            yield length, starts[is_candidate], stops[is_candidate], text_indices[
                is_candidate
            ]
            starts = starts[is_valid & (suffix_max[stops] >= surplus[starts])]

    def _similarity(self, window: np.ndarray, item: int) -> float:
        """Compute the weighted Jaccard similarity to an item. Unmatched window shingles get the maximum weight."""
        shingles, counts = np.unique(
            self._shingles[self._offsets[item] : self._offsets[item + 1]],
            return_counts=True,
        )
        weights = self._weights[self._known.searchsorted(shingles)]
        window = np.sort(window)
        overlap = np.minimum(
            counts,
            window.searchsorted(shingles, side="right") - window.searchsorted(shingles),
        )
        return float(
            weights
            @ overlap
            / (weights @ counts + _MAX_WEIGHT * (len(window) - overlap.sum()))
        )


def _compute_shingle_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return `item_id`, ordered `shingles` and their benchmark-wide `weights` for each item with at least one word."""

    def compute_shingles(texts: pa.Array) -> pa.ListArray:
        shingles, offsets = hash_shingles(texts, shingle_words)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    shingles = map_texts(sanitize_text(), compute_shingles, pa.list_(pa.int64()))
    numbered = benchmark.select(
        F.monotonically_increasing_id(), F.col("item_id").cast("long"), shingles
    )
    items = materialize(numbered.toDF("item_no", "item_id", "shingles"))
    weight = F.ceil(_MAX_WEIGHT / F.sqrt(F.count("*"))).alias("weight")
    weights = (
        items.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .agg(weight)
    )
    exploded = items.select(
        "item_no", "item_id", F.posexplode("shingles").alias("place", "shingle")
    )
    return materialize(
        join_summary(exploded, weights, ["shingle"])
        .groupBy("item_no", "item_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "shingle", "weight"))).alias(
                "parts"
            )
        )
        .selectExpr("item_id", "parts.shingle AS shingles", "parts.weight AS weights")
    )


def _iter_item_blocks(items: DataFrame, block_shingles: int) -> Iterator[list[Row]]:
    block, n_shingles = [], 0
    for item in items.toLocalIterator():
        if block and n_shingles + len(item.shingles) > block_shingles:
            yield block
            block, n_shingles = [], 0
        block.append(item)
        n_shingles += len(item.shingles)
    yield block


def _compute_window_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's weighted SimHash from prefix sums of bit votes over the shingles the windows cover."""
    covered = _covered_positions(starts, stops)
    bits = np.unpackbits(shingles[covered].view(np.uint8)).reshape(-1, 64).view(np.int8)
    votes = np.zeros((len(covered) + 1, 64), np.int64)
    np.cumsum((2 * bits - 1) * weights[covered, None], axis=0, out=votes[1:])
    return np.packbits(
        votes[covered.searchsorted(stops)] > votes[covered.searchsorted(starts)]
    ).view(np.uint64)


def _covered_positions(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the distinct positions covered by the windows, which must be in ascending order."""
    clipped_starts = np.maximum(starts, np.concatenate([[0], stops[:-1]]))
    return concat_ranges(clipped_starts, stops - clipped_starts)


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - _FILTER_BITS).view(np.int64)


def _iter_chunks(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    chunk_size = max(_CELLS_PER_CHUNK // (cells_per_value + 8), 16)
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )
