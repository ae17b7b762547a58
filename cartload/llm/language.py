"""Identify languages by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most frequent n-grams.
The distance from a document to a language is the sum of its n-grams' rank differences (the out-of-place measure).
N-grams span one to three characters of lowercased, space-padded words. Frequency ties are broken by code point.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.llm.batches import Batches, map_batches, map_texts, slice_by_bytes
from cartload.llm.corpus import doc_id, sanitize_text

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1_000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.05

# More distinct labels than this cannot be real languages. The limit bounds the size of the broadcast profiles.
_MAX_LANGUAGES = 2_000
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_COUNT_SLICE_BYTES = 2 << 20
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageProfiles:
    """Language classifier backed by a ranked n-gram profile for each language."""

    def __init__(
        self, profiles: Mapping[str, Sequence[int]], size: int = LANGUAGE_PROFILE_SIZE
    ) -> None:
        self.languages = sorted(profiles)
        self._size = size
        self._lookups = [
            (np.sort(profiles[language]), np.argsort(profiles[language]))
            for language in self.languages
        ]

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
    ) -> LanguageProfiles:
        """Fit on every `text` with a non-null `lang`, including duplicates. Skip labels whose texts have no letters."""
        texts = labeled_docs.select(
            F.col("lang").cast("string"), sanitize_text()
        ).filter("lang IS NOT NULL")
        counts = map_batches(
            texts, _count_ngrams_by_language, "lang string, gram long, n long"
        )
        rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        profiles = (
            counts.groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= size)
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
            .orderBy("lang")
            .take(_MAX_LANGUAGES + 1)
        )
        if len(profiles) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
        return cls(dict(profiles), size)

    def predict(self, text: Column) -> Column:
        """Predict the nearest language for a non-null text column, as a struct of `lang_pred` and `score`.

        The score is 1 - distance / maximum possible distance. Ties are broken alphabetically. If the text has no
        letters or no profiles were fitted, the result is `UNDETERMINED` with score 0.
        """
        broadcast_profiles = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: map(broadcast_profiles.value.nearest, texts.to_pylist()),
            _PREDICTION_TYPE,
        )

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score for a single string. See `predict`."""
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[:DOCUMENT_PROFILE_SIZE]]
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        doc_ranks, distances = np.arange(len(profile)), []
        for lang_ngrams, lang_ranks in self._lookups:
            positions = lang_ngrams[:-1].searchsorted(profile)
            rank_diffs = np.minimum(abs(lang_ranks[positions] - doc_ranks), self._size)
            distances.append(
                int(
                    np.where(
                        lang_ngrams[positions] == profile, rank_diffs, self._size
                    ).sum()
                )
            )
        min_distance = min(distances)
        return self.languages[distances.index(min_distance)], 1 - min_distance / (
            self._size * len(profile)
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` per row, including duplicates. Predictions use only the row's text."""
    return docs.select(
        doc_id(), profiles.predict(sanitize_text()).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or scores below `min_score` (e.g. an unknown script).

    If no profiles were fitted, scoring is skipped and only texts without letters are dropped.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    if not profiles.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    return docs.filter(profiles.predict(sanitize_text())["score"] >= min_score)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. Each n-gram's code points are packed into one integer."""
    codes = (
        _build_lowercase_table()
        .take(np.frombuffer(f" {text}  ".encode("utf-32-le"), "<u4"))
        .astype(np.int64)
    )
    trigrams = (
        codes[:-2] << 2 * _CODE_POINT_BITS | codes[1:-1] << _CODE_POINT_BITS | codes[2:]
    )
    trigrams.sort()
    # Every bigram and unigram is a prefix of a trigram, so their counts can be derived from the trigram counts.
    trigrams, n_trigrams = _sum_by_sorted_key(
        trigrams, np.ones(len(trigrams), np.int64)
    )
    bigrams, n_bigrams = _sum_by_sorted_key(trigrams >> _CODE_POINT_BITS, n_trigrams)
    unigrams, n_unigrams = _sum_by_sorted_key(bigrams >> _CODE_POINT_BITS, n_bigrams)
    middle_chars = trigrams >> _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
    within_word = np.concatenate(
        [
            unigrams != _SPACE,
            bigrams != _SPACE << _CODE_POINT_BITS | _SPACE,
            middle_chars != _SPACE,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    counts = np.concatenate([n_unigrams, n_bigrams, n_trigrams])
    return ngrams[within_word], counts[within_word]


def _sum_by_sorted_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (starts,) = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]).nonzero()
    return sorted_keys[starts], np.add.reduceat(counts, starts)


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for part in slice_by_bytes(texts, _COUNT_SLICE_BYTES):
                ngrams, counts = count_ngrams(" ".join(texts[part].to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    table = np.full(sys.maxunicode + 1, _SPACE, np.int32)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
