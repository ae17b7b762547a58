"""Tests for language model scoring, checked against reference token counts and exhaustive segmentation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartload.llm import queries
from cartload.llm.lm_scoring import score_documents
from cartload.llm.subword_lattice import END_TOKEN, PieceModel
from cartload.llm.tokenizer import resolve_vocabulary_path
from tests.llm.corpora import make_corpus_df, is_in_fold, generate_text, read_texts
from tests.support import assert_same_rows, sort_rows, to_sorted_rows


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.SCORING_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(path):
    return SentencePieceProcessor(model_file=path)


def reference_tokens(text):
    return [word.decode() for word in text.encode().lower().split()] + [END_TOKEN]


def enumerate_segmentations(vocabulary, text):
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        ids = [vocabulary.piece_to_id(text[:size])]
        if ids[0] == vocabulary.unk_id() or vocabulary.is_control(ids[0]):
            ids = (
                [vocabulary.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
                if size == 1
                else None
            )
        if ids:
            yield from (
                ids + suffix_ids
                for suffix_ids in enumerate_segmentations(vocabulary, text[size:])
            )


def test_forward_algorithm_sums_all_segmentations(vocabulary):
    rng = random.Random(0)
    scores = [-rng.uniform(1, 12) for _ in range(len(vocabulary))]
    model = PieceModel(vocabulary, scores)
    for word in ("a", "there", "unbelievable", "ñandú,", "x\U00010348y", "<s>"):
        total = sum(
            math.exp(sum(scores[n] for n in ids))
            for ids in enumerate_segmentations(vocabulary, "▁" + word)
        )
        assert model.log10_probability(word) == pytest.approx(math.log10(total))


def test_uses_vocabulary_probabilities_when_present(monkeypatch, path, vocabulary):
    monkeypatch.setattr(
        SentencePieceProcessor, "get_score", lambda self, piece_id: -2.5
    )
    total = sum(
        math.exp(-2.5 * len(ids))
        for ids in enumerate_segmentations(vocabulary, "▁there")
    )
    assert PieceModel.from_file(path, word_counts=None).log10_probability(
        "there"
    ) == pytest.approx(math.log10(total))


def test_scores_match_reference_implementation(spark, any_corpus, vocabulary):
    rows = [
        (doc_id, is_in_fold(doc_id, 7), reference_tokens(text))
        for doc_id, text in read_texts(any_corpus)
    ]
    word_counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    piece_counts = Counter(range(len(vocabulary)))
    for word, count in word_counts.items():
        for piece_id in vocabulary.encode(word) or [vocabulary.eos_id()]:
            piece_counts[piece_id] += count
    n_train = word_counts.total()
    n_pieces = piece_counts.total()
    model = PieceModel(
        vocabulary,
        [
            math.log(piece_counts[piece_id] / n_pieces)
            for piece_id in range(len(vocabulary))
        ],
    )
    scores = {
        token: model.log10_probability(token)
        for token in {token for *_, tokens in rows for token in tokens}
    }
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in word_counts for token in tokens),
            n_train,
            sum(
                math.log10((word_counts[token] + 1) / (n_train + len(word_counts) + 1))
                for token in tokens
            ),
            sum(scores[token] for token in tokens),
        )
        for doc_id, held_out, tokens in rows
    ]
    assert_same_rows(
        to_sorted_rows(queries.lm_scores(spark, any_corpus)), sort_rows(expected)
    )


def test_in_domain_text_scores_higher_regardless_of_broadcast_size(spark, path):
    rows = [(n, generate_text(n, 200)) for n in range(10)] + [
        (10, generate_text(10, 100, "de")),
        (11, generate_text(11, 100)),
    ]
    without_broadcast, with_broadcast = (
        to_sorted_rows(
            score_documents(make_corpus_df(spark, rows), path, F.expr("doc_id > 9"), n)
        )
        for n in (0, 100)
    )
    assert_same_rows(without_broadcast, with_broadcast)
    scores_by_id = {row[0]: row[-1] for row in without_broadcast}
    assert scores_by_id[11] > scores_by_id[10]


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, path):
    (row,) = score_documents(
        make_corpus_df(spark, [(1, None)]), path, F.lit(True)
    ).collect()
    assert tuple(row) == (1, True, 1, 0, 0, 0.0, pytest.approx(-math.log10(32_000)))
