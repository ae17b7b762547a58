"""Vectorized hashing of word shingles, without per-word Python objects or a word cache.

Words are runs of letters and digits, compared after NFKC normalization and case folding.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from cartload.llm.batches import lengths_to_offsets, concat_ranges, slice_by_bytes

# Each character needs several 64-bit values, so keep slices small enough to fit in the CPU cache.
_HASH_SLICE_BYTES = 64 << 10
_CODE_POINT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of uint64 shingle hashes and each text's offsets into it. Texts must be non-null.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    chunks = [
        _shingles(texts[text_slice].to_pylist(), width)
        for text_slice in slice_by_bytes(texts, _HASH_SLICE_BYTES) or [slice(0)]
    ]
    hashes, n_shingles = map(np.concatenate, zip(*chunks))
    return hashes, lengths_to_offsets(n_shingles)


def _shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = _hash_words(texts)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for position in range(width):
        window_hashes += padded[position : position + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    window_hashes ^= window_hashes >> 32
    return (
        window_hashes[
            concat_ranges(offsets[:-1] + width * np.arange(len(texts)), n_shingles)
        ],
        n_shingles,
    )


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word by summing its (position, character) hashes. Return the word hashes and per-text offsets."""
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() + " " for text in texts
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    in_word = _build_alphanumeric_table().take(code_points)
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = stops - starts
    hashes = (
        concat_ranges(np.ones_like(lengths), lengths).view(np.uint64)
        << _CODE_POINT_BITS
        | code_points[in_word]
    )
    for _ in range(2):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    text_starts = lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
    return np.add.reduceat(
        hashes, lengths_to_offsets(lengths)[:-1]
    ), starts.searchsorted(text_starts)


@cache
def _build_alphanumeric_table() -> np.ndarray:
    """Build a boolean lookup table that marks each alphanumeric code point."""
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
