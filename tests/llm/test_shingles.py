"""Test shingle hashing against a pure Python shingling reference."""

import re
import unicodedata
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartload.llm.shingles import hash_shingles

TEXTS = st.lists(
    st.text("abAB1 _.\n\x00ßſé\u0301ﬁ漢𝐚", max_size=30) | st.text(max_size=30),
    max_size=6,
)


def reference_shingles(text, width):
    words = re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).casefold())
    return list(zip(*(words[start:] for start in range(min(width, len(words))))))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_map_one_to_one_to_shingles(texts, width):
    hashes, offsets = hash_shingles(pa.array(texts, pa.string()), width)
    expected = [reference_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert (
        len(set(zip(hashes.tolist(), shingles, strict=True)))
        == len(set(shingles))
        == len(set(hashes.tolist()))
    )


def test_similar_words_get_distinct_hashes_with_balanced_bits():
    words = list(map("".join, product("abcdefgh", repeat=6)))
    hashes, _ = hash_shingles(pa.array([" ".join(words)]), 1)
    assert len(np.unique(hashes)) == len(words)
    assert (
        abs(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).mean(axis=0) - 0.5
        ).max()
        < 0.01
    )


def test_hashes_are_independent_of_batch_position():
    texts = [
        "One two, three four five six.",
        "",
        "x" * 200_000,
        "short",
        "word " * 50_000,
    ] * 2
    hashes, offsets = hash_shingles(pa.array(texts), 5)
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        assert np.array_equal(hashes[start:stop], hash_shingles(pa.array([text]), 5)[0])
