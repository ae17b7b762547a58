"""Tests for benchmark decontamination, checked against brute-force sliding-window similarity."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartload.llm import queries
from cartload.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from cartload.llm.hamming_index import HammingIndex
from tests.llm.corpora import (
    make_benchmark_table,
    make_corpus_df,
    generate_text,
    read_texts,
)
from tests.support import to_sorted_rows


def split_words(text):
    return re.findall(r"[^\W_]+", text.casefold())


def make_shingles(text):
    words = split_words(text)
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    ]


def best_similarity(text, item, items):
    def total_weight(counts):
        return sum(
            n * math.ceil(100 / math.sqrt(doc_freq[shingle]))
            for shingle, n in counts.items()
        )

    doc_freq = Counter(
        shingle for other in items for shingle in set(make_shingles(other))
    )
    shingles = make_shingles(text)
    item_counts = Counter(make_shingles(item))
    windows = (
        Counter(shingles[n : n + item_counts.total()])
        for n in range(max(len(shingles) - item_counts.total(), 0) + 1)
    )
    return max(
        total_weight(window & item_counts)
        / (total_weight(item_counts) + 100 * (window - item_counts).total())
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 7, 15, 24])
def test_hamming_index_finds_all_neighbors_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((300, 64)) < rng.random((300, 1)) / 3).view(
        np.uint64
    )
    expected = np.argwhere(
        np.bitwise_count((fingerprints ^ noise)[:, None] ^ fingerprints) <= radius
    )
    assert (
        np.column_stack(
            HammingIndex(fingerprints, radius).search(fingerprints ^ noise)
        ).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "radius, least_recall", [(MatchConfig().radius, 0.95), (64, 1)]
)
def test_benchmark_matches_agree_with_brute_force(spark, radius, least_recall):
    rng = random.Random(3)
    items = [
        "Which of the following is true of " * (n % 2) + generate_text(n, 12 + 9 * n)
        for n in range(8)
    ]
    texts = []
    for n in range(120):
        words = items[n % 8].split()[rng.randrange(4) :]
        if n % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            " ".join(
                [
                    generate_text(f"a{n}", rng.choice([0, 9])),
                    *words,
                    generate_text(f"b{n}", rng.choice([0, 9])),
                ]
            )
        )
    docs_df = make_corpus_df(spark, list(enumerate(texts)))
    benchmark_df = spark.createDataFrame(make_benchmark_table(list(enumerate(items))))
    matches = find_benchmark_matches(
        docs_df, benchmark_df, MatchConfig(radius=radius, block_shingles=200)
    ).collect()
    actual = {
        (match.doc_key.doc_id, match.item_id): match.similarity for match in matches
    }
    exact_similarities = {
        (n, n % 8): best_similarity(text, items[n % 8], items)
        for n, text in enumerate(texts)
    }
    expected = {
        pair: similarity
        for pair, similarity in exact_similarities.items()
        if similarity >= 0.8
    }
    assert 40 < len(expected) < len(texts)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= least_recall * len(expected)


def test_flags_documents_containing_full_benchmark_item(spark, any_corpus):
    items = [
        split_words(text or "")
        for text in pq.read_table(f"{any_corpus}/benchmark.parquet")["text"].to_pylist()
    ]

    def contains_item(text):
        words = split_words(text)
        joined = " ".join(["", *words, ""])
        return any(
            (
                " ".join(["", *item, ""]) in joined
                if len(item) >= 5
                else item == words != []
            )
            for item in items
        )

    expected = Counter(
        (doc_id, contains_item(text)) for doc_id, text in read_texts(any_corpus)
    )
    assert (
        Counter(
            row[:2]
            for row in to_sorted_rows(
                queries.benchmark_contamination(spark, any_corpus)
            )
        )
        == expected
    )


def test_matching_is_invariant_to_case_punctuation_and_block_size(spark):
    first_item = generate_text("one", 30)
    second_item = generate_text("other", 30)
    benchmark_df = spark.createDataFrame(
        make_benchmark_table(
            [(1, first_item), (1, first_item), (2, second_item), (3, "Yes")]
        )
    )
    rows = [
        (1, "!! ".join(first_item.upper().split())),
        (2, f"{second_item} and {first_item}"),
        (3, "Yes it is so, he said"),
        (4, "yes."),
    ]
    docs_df = make_corpus_df(spark, rows)
    small_block_config = MatchConfig(block_shingles=40)
    assert to_sorted_rows(
        flag_contaminated(docs_df, benchmark_df, small_block_config)
    ) == [
        (1, True, [1], 1.0),
        (2, True, [1, 2], 1.0),
        (3, False, [], 0.0),
        (4, True, [3], 1.0),
    ]
    assert to_sorted_rows(drop_contaminated(docs_df, benchmark_df)) == to_sorted_rows(
        docs_df.filter("doc_id = 3")
    )
