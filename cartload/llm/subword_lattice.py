"""Compute a word's probability under a unigram subword model, marginalized over all segmentations.

The model follows Kudo, "Subword Regularization" (2018): pieces are drawn independently. The pieces come from an
existing SentencePiece vocabulary, which is never modified.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartload.llm.batches import Batches, map_batches, unpack_lists

# End-of-document sentinel used when counting or scoring words. Real words are never empty, so it cannot collide.
END_TOKEN = ""

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel:
    """A unigram model with a natural log probability for each piece ID in a vocabulary."""

    def __init__(
        self, vocabulary: SentencePieceProcessor, scores: Sequence[float]
    ) -> None:
        pieces = {
            vocabulary.id_to_piece(piece_id): scores[piece_id]
            for piece_id in _get_text_piece_ids(vocabulary)
        }
        # Index piece prefixes too, so the search from a given position can stop at the first failed lookup.
        self._pieces = {
            piece[:size]: -math.inf for piece in pieces for size in range(1, len(piece))
        } | pieces
        self._bytes = [
            scores[vocabulary.piece_to_id(f"<0x{byte:02X}>")] for byte in range(256)
        ]
        self._end = scores[_get_end_id(vocabulary)]

    @classmethod
    def from_file(cls, path: str, word_counts: DataFrame) -> PieceModel:
        """Load a model, using a unigram vocabulary's stored scores or else estimating them from `word` and `count`.

        A BPE vocabulary stores merge ranks rather than probabilities. In that case each piece's probability is its
        relative frequency in the tokenized `word_counts`, with add-one smoothing.
        """
        definition = Path(path).read_bytes()
        vocabulary = _load_vocabulary(definition)
        stored_scores = {
            piece_id: vocabulary.get_score(piece_id)
            for piece_id in _get_text_piece_ids(vocabulary)
        }
        if not all(score.is_integer() for score in stored_scores.values()):
            min_score = min(stored_scores.values())
            return cls(
                vocabulary,
                [
                    stored_scores.get(piece_id, min_score)
                    for piece_id in range(len(vocabulary))
                ],
            )
        counts = _count_pieces(word_counts, definition) + 1
        return cls(vocabulary, np.log(counts / counts.sum()).tolist())

    def log10_probability(self, word: str) -> float:
        """Run the forward algorithm over the word's lattice in log space, with byte fallback for unknown characters."""
        if word == END_TOKEN:
            return self._end / math.log(10)
        text = _WORD_START + word
        lookup = self._pieces.get
        neg_inf = -math.inf
        length = len(text)
        forward = [0.0] + [neg_inf] * length
        for start, character in enumerate(text):
            stop = start + 1
            score = lookup(character, neg_inf)
            prefix_score = forward[start]
            if score == neg_inf:
                score = sum(self._bytes[byte] for byte in character.encode())
            while score is not None:
                if score != neg_inf:
                    new, old = prefix_score + score, forward[stop]
                    forward[stop] = (new if new > old else old) + math.log1p(
                        math.exp(-abs(new - old))
                    )
                stop += 1
                score = lookup(text[start:stop]) if stop <= length else None
        return forward[-1] / math.log(10)


def _count_pieces(word_counts: DataFrame, definition: bytes) -> np.ndarray:
    """Count occurrences of each piece ID. Each task pre-aggregates to one total per ID, regardless of input size."""

    def count_partition(batches: Batches) -> Batches:
        vocabulary = _load_vocabulary(definition)
        totals = np.zeros(len(vocabulary))
        for batch in batches:
            encoded = vocabulary.encode(batch["word"].to_pylist(), num_threads=1)
            ids, offsets = unpack_lists(
                pa.array([ids or [_get_end_id(vocabulary)] for ids in encoded])
            )
            totals += np.bincount(
                ids, np.repeat(batch["count"].to_numpy(), np.diff(offsets)), len(totals)
            )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = map_batches(
        word_counts.filter("count > 0").select("word", "count"),
        count_partition,
        "id long, n double",
    )
    counts = np.zeros(len(_load_vocabulary(definition)))
    for piece_id, total in partial_counts.groupBy("id").agg(F.sum("n")).collect():
        counts[piece_id] = total
    return counts


@lru_cache(maxsize=1)
def _load_vocabulary(definition: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=definition)


def _get_text_piece_ids(vocabulary: SentencePieceProcessor) -> list[int]:
    special_token_checks = (
        vocabulary.is_control,
        vocabulary.is_unknown,
        vocabulary.is_byte,
        vocabulary.is_unused,
    )
    return [
        piece_id
        for piece_id in range(len(vocabulary))
        if not any(check(piece_id) for check in special_token_checks)
    ]


def _get_end_id(vocabulary: SentencePieceProcessor) -> int:
    return vocabulary.eos_id() if vocabulary.eos_id() >= 0 else vocabulary.unk_id()
