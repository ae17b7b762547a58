"""Tests for language identification, checked against reference n-gram counts and held-out documents."""

import re
from collections import Counter

from cartload.llm import queries
from cartload.llm.language import LanguageProfiles, drop_unidentified
from tests.llm.corpora import (
    make_corpus_df,
    is_in_fold,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, to_sorted_rows


def reference_profile(texts, size):
    words = (word for text in texts for word in re.findall(r"[^\W\d_]+", text or ""))
    padded = [f" {''.join(letter.lower()[0] for letter in word)} " for word in words]
    counts = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    ranked = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predictions_match_reference_profiles_fit_on_training_split(spark, odd_corpus):
    training_rows = [
        (text, lang)
        for doc_id, text, lang in make_edge_case_rows()
        if lang and not is_in_fold(doc_id, 4)
    ]
    profiles = {
        name: reference_profile([t for t, lang in training_rows if lang == name], 1000)
        for name in ("de", "en", "es")
    }
    expected = []
    for doc_id, text, _ in make_edge_case_rows():
        doc_profile = reference_profile([text], 300)
        distance, name = min(
            (
                sum(
                    abs(lang_profile[ngram] - rank) if ngram in lang_profile else 1000
                    for ngram, rank in doc_profile.items()
                ),
                name,
            )
            for name, lang_profile in profiles.items()
        )
        prediction = (
            (name, 1 - distance / 1000 / len(doc_profile))
            if doc_profile
            else ("und", 0.0)
        )
        expected.append((doc_id, is_in_fold(doc_id, 4), *prediction))
    assert_same_rows(
        sorted(to_sorted_rows(queries.language_id(spark, odd_corpus)), key=repr),
        sorted(expected, key=repr),
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = queries.language_id(spark, sample_dir).join(labels_df, "doc_id")
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.language_id(spark, empty_corpus).collect() == []


def test_drops_unknown_scripts_only_when_profiles_exist(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (1, generate_text(1, 300), "en"),
            (2, "The."),
            (3, "Совсем другой язык"),
            (4, "12 %"),
            (5, None),
        ],
    )
    for training_df, expected_ids in (
        (docs_df, [1, 2]),
        (docs_df.filter("lang IS NULL"), [1, 2, 3]),
    ):
        assert [
            row[0]
            for row in to_sorted_rows(
                drop_unidentified(docs_df, LanguageProfiles.fit(training_df))
            )
        ] == expected_ids


def test_ties_resolve_to_first_language(spark):
    profiles = LanguageProfiles.fit(
        make_corpus_df(
            spark, [(1, "same words", "yy"), (2, "same words", "xx"), (3, "1", "aa")]
        )
    )
    assert profiles.languages == ["xx", "yy"]
    assert profiles.nearest("Same words!") == ("xx", 1.0)
