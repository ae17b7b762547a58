"""Tests that check bin completion against exhaustive search and packed sequences against reference token IDs."""

import random
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np

from cartload.llm import bin_completion, queries
from cartload.llm.packing import pack_documents
from cartload.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from tests.llm.corpora import (
    checksum,
    make_corpus_df,
    library_ids,
    generate_text,
    read_texts,
)
from tests.support import sort_rows, to_sorted_rows


def min_bin_count(sizes, capacity):
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        prev_states = (
            (best[mask ^ 1 << n], size) for n, size in enumerate(sizes) if mask >> n & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in prev_states
            )
        )
    return best[-1][0]


def assert_gapless(layout, capacity):
    sequences = defaultdict(list)
    for row in layout:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_search_is_optimal_and_improves_on_best_fit():
    rng, n_improved = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([10, 31, 100])
        min_size, max_size = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(1, 10))]
        bins = bin_completion.pack_bins(sizes, capacity)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= capacity
        assert (
            bin_completion.lower_bound(sizes, capacity)
            <= len(bins)
            == min_bin_count(sizes, capacity)
        )
        n_improved += len(bins) < len(
            bin_completion.best_fit_decreasing(sizes, capacity)
        )
    assert n_improved > 3
    assert bin_completion.pack_bins([], 10) == []


def test_packs_all_items_when_search_budget_is_exhausted():
    rng = random.Random(2)
    sizes = [2 * rng.randint(200, 450) for _ in range(4_000)]
    bins = bin_completion.pack_bins(sizes, 2_047, steps_per_item=0)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2_047
    assert len(bins) <= len(bin_completion.best_fit_decreasing(sizes, 2_047))


def test_packs_each_chunk_exactly_once(spark, any_corpus):
    expected = []
    for doc_id, text in read_texts(any_corpus):
        ids = [*library_ids(queries.TRAINING_VOCABULARY, text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start : start + 2048]),
                    checksum(ids[start : start + 2048]),
                )
            )
    layout = queries.packed_sequences(spark, any_corpus).collect()
    assert sort_rows(row[:5] for row in layout) == sort_rows(expected)
    assert (
        assert_gapless(layout, 2048)
        <= bin_completion.lower_bound([row[3] for row in expected], 2048) + 1
    )


def test_sequences_preserve_tokens_with_multiple_groups_and_many_duplicate_rows(spark):
    rows = [(n, generate_text(n, n % 12)) for n in range(80)] + [(None, "again")] * 90
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(queries.TRAINING_VOCABULARY))
    packing = pack_documents(
        make_corpus_df(spark, rows), tokenizer, 0, 64, pieces_per_group=20
    )
    assert_gapless(packing.layout.collect(), 64)
    actual = [
        (doc_id, ids.tolist())
        for sequence in packing.sequences().collect()
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (n, [*library_ids(queries.TRAINING_VOCABULARY, text), 0]) for n, text in rows
    )


def test_layout_is_independent_of_input_order(spark):
    rows = [(n, generate_text(n % 5, 100 * (n % 5))) for n in range(40)]
    forward_layout, reversed_layout = (
        to_sorted_rows(queries.build_sequence_layout(make_corpus_df(spark, input_rows)))
        for input_rows in (rows, rows[::-1])
    )
    assert forward_layout == reversed_layout
