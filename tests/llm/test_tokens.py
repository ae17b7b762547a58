"""Test tokenization, token counts and token files against full-text encoding by the `tokenizers` library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from cartload.llm import addressable_codes, queries, word_cache
from cartload.llm.token_counts import count_tokens
from cartload.llm.token_files import TokenFile, TokenStore, write_token_store
from cartload.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from tests.llm.corpora import (
    checksum,
    make_corpus_df,
    library_ids,
    generate_text,
    read_texts,
)
from tests.support import sort_rows, to_sorted_rows, settings

WORD_BPE = queries.TRAINING_VOCABULARY
BYTE_BPE = queries.COUNTING_VOCABULARY
FRAGMENTS = [
    *"ab Z  \n\n\t\r.,!'\"<|>=1é東Σİ😀 \u0085 　̸́\x1c\x00",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]


def generate_edge_case_texts(n):
    rng = random.Random(n)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_per_word_encoding_matches_full_text_encoding(
    spark, monkeypatch, vocabulary, cache_bytes
):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(vocabulary))
    for texts in (generate_edge_case_texts(5_000), [""], generate_edge_case_texts(500)):
        sliced = pa.array(["left out", *texts])[1:]
        assert tokenizer.encode(sliced).to_pylist() == [
            library_ids(vocabulary, text) for text in texts
        ]


def test_unknown_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(resolve_vocabulary_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    reference_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
    texts = generate_edge_case_texts(200)
    encoded = Tokenizer(spark, str(tmp_path / "other.json")).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_token_counts_match_reference_tokenizer(spark, any_corpus):
    expected = [
        (n, len(text.encode()), len(library_ids(BYTE_BPE, text)))
        for n, text in read_texts(any_corpus)
    ]
    assert to_sorted_rows(queries.token_counts(spark, any_corpus)) == sort_rows(
        (*row, row[2] > 1024) for row in expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def check_counts_and_get_cache_size(vocabulary, texts):
        tokenizer = Tokenizer(spark, resolve_vocabulary_path(vocabulary))
        counts_df = count_tokens(
            make_corpus_df(spark, list(enumerate(texts))),
            tokenizer,
            str(tmp_path / "cache"),
        )
        assert [row[2] for row in to_sorted_rows(counts_df)] == [
            len(library_ids(vocabulary, text or "")) for text in texts
        ]
        return len(pq.read_table(tmp_path / "cache"))

    assert (
        check_counts_and_get_cache_size(BYTE_BPE, ["a b", "a b", "a  b", None, ""]) == 3
    )
    assert check_counts_and_get_cache_size(BYTE_BPE, ["a b", "new text"]) == 4
    # Cache entries are per tokenizer. This one ignores whitespace, so both texts share a cache key.
    assert check_counts_and_get_cache_size(WORD_BPE, ["a b", "a \n b"]) == 5


def test_duplicate_rows_are_encoded_once(spark, tmp_path):
    docs_df = make_corpus_df(spark, [(1, "a b"), (None, "a b c")] * 30)
    counts_df = count_tokens(
        docs_df,
        Tokenizer(spark, resolve_vocabulary_path(BYTE_BPE)),
        str(tmp_path / "cache"),
    )
    assert to_sorted_rows(counts_df) == sort_rows([(1, 3, 2), (None, 5, 3)] * 30)
    assert len(pq.read_table(tmp_path / "cache")) == 2


@pytest.mark.parametrize(
    "n_numbers, n_bits", [(0, 1), (1, 32), (511, 3), (512, 16), (5_000, 32), (5_000, 1)]
)
def test_addressable_codes_support_random_access_and_range_reads(n_numbers, n_bits):
    rng = np.random.default_rng(n_numbers)
    numbers = (
        rng.integers(0, 1 << n_bits, n_numbers) >> rng.integers(0, n_bits, n_numbers)
    ).astype(np.uint32)
    codes = addressable_codes.AddressableCodes(addressable_codes.encode(numbers))
    positions = rng.permutation(n_numbers)
    assert codes.take(positions).tolist() == numbers[positions].tolist()
    for start, stop in [
        (0, n_numbers),
        *np.sort(rng.integers(0, n_numbers + 1, (30, 2))).tolist(),
    ]:
        assert codes.read(start, stop).tolist() == numbers[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.take(np.array([n_numbers]))


def test_addressable_codes_compress_small_numbers():
    numbers = np.array([3] * 9_990 + [2**32 - 1] * 10, np.uint32)
    assert addressable_codes.encode(numbers).nbytes * 8 / len(numbers) < 3.3


def test_token_files_round_trip_in_doc_id_order(spark, any_corpus):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_texts(any_corpus),
        key=lambda row: (row[0] is None, row[0] or 0, row[1].encode()),
    ):
        token_ids = [*library_ids(WORD_BPE, text), 2]
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert to_sorted_rows(queries.token_files(spark, any_corpus)) == sort_rows(expected)


def test_null_id_documents_are_split_across_tasks_and_sorted_by_text(spark, tmp_path):
    texts = [generate_text(n, 30) for n in range(200)]
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(WORD_BPE))
    store = write_token_store(
        make_corpus_df(spark, [(None, text) for text in texts]),
        tokenizer,
        2,
        str(tmp_path / "store"),
    )
    assert store.manifest.select("file").distinct().count() >= 6
    stored_token_ids = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in store.documents().orderBy("start").collect()
    ]
    assert stored_token_ids == [
        [*library_ids(WORD_BPE, text), 2] for text in sorted(texts)
    ]


def test_token_store_supports_random_access_and_ignores_files_not_in_manifest(
    spark, tmp_path
):
    rows = [(n, generate_text(n, 40)) for n in range(60)]
    store_dir = tmp_path / "token store"
    tokenizer = Tokenizer(spark, resolve_vocabulary_path(WORD_BPE))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        store = write_token_store(
            make_corpus_df(spark, rows[::-1]), tokenizer, 2, str(store_dir)
        )
    expected_tokens = [
        token for _, text in rows for token in [*library_ids(WORD_BPE, text), 2]
    ]
    for file_name, start in store.manifest.groupBy("file").min("start").collect():
        token_file = TokenFile(str(store_dir / "tokens" / file_name))
        positions = random.Random(start).sample(range(len(token_file)), 50)
        assert len(token_file.segments) > 1
        assert token_file.take(positions).tolist() == [
            expected_tokens[start + position] for position in positions
        ]

    # Simulate a partial file left behind by a lost executor.
    (store_dir / "tokens" / "part-000000-unfinished.dac").write_bytes(b"TOKD")
    assert TokenStore(spark, str(store_dir)).documents().count() == len(rows)
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus_df(spark, rows), tokenizer, 2, str(store_dir))
