"""Memoize an expensive function per distinct word of a corpus instead of calling it for each occurrence."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartload.llm.batches import lengths_to_offsets, slice_by_bytes

# Punctuation that starts a new word when it follows an ASCII letter.
PUNCTUATION = '!"#$%&()*,.:;?'
# Never split the whitespace before this character, since a tokenizer treats a special token as the end of a text.
SPECIAL_TOKEN_PREFIX = "<"

_CACHE_BYTES = 32 << 20
_BYTES_PER_LOOKUP = 4 << 20
_BYTES_PER_CALL = 16 << 10


class WordCache:
    """Caches a text-to-integers function by word. Its result on a text must equal its concatenated per-word results.

    Texts are split before a space or line feed that precedes a visible character, and between an ASCII letter and
    `PUNCTUATION`. The resulting words preserve every byte of the text. The cache is cleared when it is full, which
    affects performance but never results.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], Sequence[Sequence[int]]],
        value_type: pa.DataType,
    ) -> None:
        self._convert = convert
        self._list_type = pa.list_(value_type)
        self._clear()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = [
            self._look_up(texts[part])
            for part in slice_by_bytes(texts, _BYTES_PER_LOOKUP)
        ]
        # Workers are reused across tasks, and both allocators would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return pa.chunked_array(chunks, self._list_type).combine_chunks()

    def _look_up(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._enter(dict_encoded.dictionary)
        word_results = self._numbers.take(cache_indices).take(dict_encoded.indices)
        if self._words.nbytes + self._numbers.nbytes > _CACHE_BYTES:
            self._clear()
        return pa.ListArray.from_arrays(
            word_results.offsets.take(word_offsets), word_results.values
        )

    def _enter(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Convert and store any uncached words, and return the cache index of every input word."""
        # Probe the batch's words with the cached ones: a hash table of the cached words would dwarf the cache itself.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        converted = (
            self._convert(misses[part].to_pylist())
            for part in slice_by_bytes(misses, _BYTES_PER_CALL)
        )
        self._numbers = pa.concat_arrays(
            [self._numbers, *(pa.array(chunk, self._list_type) for chunk in converted)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return cache_indices

    def _clear(self) -> None:
        self._words, self._numbers = pa.array([], pa.string()), pa.array(
            [], self._list_type
        )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words of all texts, and offsets: the index of each text's first word, then the total word count."""
    content = b"".join(texts.cast(pa.large_binary()).to_pylist())
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    byte_kinds = np.frombuffer(content.translate(_BYTE_KINDS), np.uint8)
    current_kind = byte_kinds[:-1]
    next_kind = byte_kinds[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (current_kind == _SPACE) & (next_kind >= _VISIBLE)
    # The byte after a text's last byte belongs to the next text, so it must not trigger a split.
    is_boundary[text_starts - 1] = False
    is_boundary[1:-1] |= (current_kind == _LETTER) & (next_kind == _MARK)
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)
    )
    return words, np.searchsorted(bounds, text_starts)


_OTHER, _SPACE, _VISIBLE, _LETTER, _MARK = range(5)


def _classify_byte(byte: int) -> int:
    chars_by_kind = {
        _SPACE: " \n",
        _LETTER: string.ascii_letters,
        _MARK: PUNCTUATION,
        _OTHER: SPECIAL_TOKEN_PREFIX,
    }
    for kind, characters in chars_by_kind.items():
        if chr(byte) in characters:
            return kind
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    return (
        _VISIBLE
        if 0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        else _OTHER
    )


_BYTE_KINDS = bytes(map(_classify_byte, range(256)))
