"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

From Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013). Level 0 stores the
low-order bits of every value and a continuation bitmap. Level 1 stores the next bits of the flagged values, and so on.
A value's index in the next level is the rank of its continuation bit, found in constant time using a rank directory.

The encoding is a sequence of little-endian 64-bit words: the number of levels, each level's width and count, then each
level's chunks, bitmap and rank directory. The last level has only chunks. Chunks never cross word boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")

_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_RANK_BLOCK = 64 * _WORDS_PER_RANK_BLOCK


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit integers into 64-bit words, using the chunk widths that minimize the encoded size."""
    widths = _find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        chunks = _pad_to_rows(
            values & np.uint32((1 << width) - 1), 64 // width, WORD_DTYPE
        )
        sections.append(chunks @ (np.uint64(1) << _bit_offsets(width)))
        if level < len(widths):
            high_bits = values >> width
            has_more = high_bits > 0
            bitmap = np.packbits(
                _pad_to_rows(has_more, _BITS_PER_RANK_BLOCK, bool),
                axis=1,
                bitorder="little",
            ).view(WORD_DTYPE)
            popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=WORD_DTYPE)
            sections += [bitmap.ravel(), np.cumsum(popcounts) - popcounts]
            values = high_bits[np.flatnonzero(has_more)]
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


class AddressableCodes:
    """Random-access DAC reader. Reads `words` in place, so it can be a memory-mapped file."""

    def __init__(self, words: np.ndarray) -> None:
        n_levels = int(words[0])
        level_headers = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * n_levels :]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, start=1):
            n_rank_blocks = -(-count // _BITS_PER_RANK_BLOCK) if level < n_levels else 0
            section_sizes = [
                -(-count // (64 // width)),
                n_rank_blocks * _WORDS_PER_RANK_BLOCK,
                n_rank_blocks,
            ]
            chunks, bitmap, ranks, remaining = np.split(
                remaining, np.cumsum(section_sizes)
            )
            self._levels.append(_Level(width, count, chunks, bitmap, ranks))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices. Each lookup reads a constant number of words per level."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must be from 0 to {len(self) - 1}")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_more = level.goes_on_at(indices)
                indices = level.rank(indices[has_more])
                pending = pending[has_more]
                shift = shift + level.width
        return values

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the range `[start, stop)`. It is contiguous in every level, so one rank query per level suffices."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"the range must lie within 0 to {len(self)}")
        return self._read(0, start, stop - start)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_from(start, count)
        if count and level is not self._levels[-1]:
            pending = np.flatnonzero(level.goes_on_from(start, count))
            (next_start,) = level.rank(np.array([start])).tolist()
            values[pending] |= (
                self._read(depth + 1, next_start, len(pending)) << level.width
            )
        return values


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word_index, chunk_index = np.divmod(indices, 64 // self.width)
        return self._lowest(
            self.chunks[word_index] >> _bit_offsets(self.width)[chunk_index]
        )

    def chunks_from(self, start: int, count: int) -> np.ndarray:
        chunks_per_word = 64 // self.width
        words = self.chunks[
            start // chunks_per_word : (start + count) // chunks_per_word + 1
        ]
        return self._lowest(words[:, None] >> _bit_offsets(self.width)).ravel()[
            start % chunks_per_word :
        ][:count]

    def goes_on_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices // 64] >> (indices % 64).astype(WORD_DTYPE) & 1
        ).astype(bool)

    def goes_on_from(self, start: int, count: int) -> np.ndarray:
        words = self.bitmap[start // 64 : (start + count) // 64 + 1]
        return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)[
            start % 64 :
        ][:count]

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, bit_offset = np.divmod(indices, _BITS_PER_RANK_BLOCK)
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK_BLOCK)[block]
        n_prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64
        ).astype(WORD_DTYPE)
        local_rank = (
            np.bitwise_count(words) - np.bitwise_count(words >> n_prefix_bits)
        ).sum(axis=1, dtype=WORD_DTYPE)
        return (self.ranks[block] + local_rank).astype(np.int64)

    def _lowest(self, words: np.ndarray) -> np.ndarray:
        return words.astype(np.uint32) & np.uint32((1 << self.width) - 1)


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Choose chunk widths by dynamic programming. `best[low]` is the optimal (cost, widths) for bits `low` and up."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        candidates = []
        for high in range(low + 1, n_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + (
                1 + 1 / _WORDS_PER_RANK_BLOCK if high < n_bits else 0
            )
            candidates.append(
                (count * bits_per_value + best[high][0], [high - low, *best[high][1]])
            )
        best[low] = min(candidates)
    return best[0][1]


def _bit_offsets(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=WORD_DTYPE) * np.uint64(width)


def _pad_to_rows(
    values: np.ndarray, row_length: int, dtype: np.dtype | type
) -> np.ndarray:
    rows = np.zeros((-(-len(values) // row_length), row_length), dtype)
    rows.ravel()[: len(values)] = values
    return rows
