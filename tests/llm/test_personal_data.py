"""Test PII detection against reference rules and hand-labelled sentences. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from cartload.llm import queries
from cartload.llm.pii.boosting import BoostedTrees
from cartload.llm.pii.detection import SpanClassifier, detect_pii
from cartload.llm.pii.examples import N_EXAMPLES, generate_labelled_examples
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, read_texts
from tests.support import get_final_plan, sort_rows, to_sorted_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(generate_labelled_examples(spark))


def test_query_reports_base_spans_and_does_not_flag_clean_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(read_texts(sample_dir))
    for doc_id, text in read_texts(sample_dir):
        spans, row = reference_spans(text), rows_by_id[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        card_spans = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"(?<=[a-z] )\d{16}(?= [a-z])", text)
        ]
        assert {*formatted_spans, *card_spans} <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans or re.search(r"\b\d{16}\b|\+1 \(", text))


def test_base_spans_match_reference_on_random_text(spark, classifier):
    rng = random.Random(0)
    fragments = [
        *"@@..--  +_()aé😀\n",
        "1",
        "25",
        "256",
        "007",
        "4111111111111111",
        "1.2.3.4",
        "x@y.z",
        "+1 555 010 0199",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(1_500)
    ]
    edge_cases = [
        "a@b.c_d@e.f",
        "1" * 3_000 + " 1" * 20_000,
        "a@b" + ".c" * 20_000,
        "a@b.c " * 5_000,
    ]
    rows += enumerate(edge_cases, start=len(rows))
    spans_by_id = {
        row.doc_id: row.spans
        for row in detect_pii(make_corpus_df(spark, rows), classifier).collect()
    }
    for doc_id, text in rows:
        assert sorted(
            (s.kind, s.start, s.end) for s in spans_by_id[doc_id] if s.is_base
        ) == sorted(reference_spans(text))


def test_detection_uses_context_and_redacts_overlapping_spans_once(spark, classifier):
    redactions = {
        "Écris à jo@mail.example 😀 ou 10.0.0.1!": "Écris à <email> 😀 ou <ip>!",
        "pay with 1234 5678 9012 3456 today": "pay with <card> today",
        "4111111111111111 5555555555554444": "<card> <card>",
        "phone: 5550100199, SSN 078-05-1120": "phone: <phone>, SSN <ssn>",
        "+1 (555) 010-0199 192.168.100.200": "<phone> <ip>",
        "IBAN DE00 1234 5678 9012 3456 78.": "IBAN <iban>.",
        "jo [at] mail [dot] example from 2001:db8::1f": "<email> from <ip>",
        "1.2.3.4@mail.example": "<email>",
    }
    clean_texts = [
        "order 1234567890123456",
        "it took 5550100199 steps",
        "at 2024-01-15 10:30:00",
        "a" * 300_000 + ": 3.14",
    ]
    redactions |= dict(zip(clean_texts, clean_texts))
    result_df = detect_pii(
        make_corpus_df(spark, list(enumerate(redactions))), classifier
    )
    assert [row.redacted for row in result_df.orderBy("doc_id").collect()] == list(
        redactions.values()
    )
    assert not re.search("Python|Pandas|Arrow", get_final_plan(result_df))


def test_classifier_recall_and_precision_on_holdout_set(spark, classifier):
    holdout_df = generate_labelled_examples(spark, N_EXAMPLES + 1_000).where(
        f"doc_id >= {N_EXAMPLES}"
    )
    expected, predicted = (
        {
            (row.doc_id, span.kind, span.start, span.end)
            for row in df.collect()
            for span in row.spans
        }
        for df in (holdout_df, detect_pii(holdout_df, classifier))
    )
    assert len(expected & predicted) >= 0.97 * len(expected)
    assert len(expected & predicted) >= 0.9 * len(predicted)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        make_edge_case_rows() + [(None, "to a@b.c"), (1, "to a@b.c"), (1, "to a@b.c")],
    ],
)
def test_detection_preserves_edge_case_rows(spark, classifier, rows):
    result_df = detect_pii(make_corpus_df(spark, rows), classifier).select(
        "doc_id", "redacted"
    )
    assert to_sorted_rows(result_df) == sort_rows(
        (row[0], (row[1] or "").replace("a@b.c", "<email>")) for row in rows
    )


def test_boosted_trees_learn_feature_interaction_and_score_in_spark(spark):
    features = np.random.default_rng(0).integers(0, 4, (400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 0)
    df = spark.createDataFrame(
        list(zip(features.tolist(), labels.tolist())),
        "features array<int>, label boolean",
    )
    margin = BoostedTrees.fit(features, labels, n_trees=10, depth=2).margin(df.features)
    assert df.where((margin > 0) != df.label).isEmpty()
