"""Tests for converting raw text to declared types, using hand-written values."""

from datetime import date
from decimal import Decimal

import pytest

from cartload.functions.text import count_unencodable_chars, fold
from cartload.operators.cleaning import repair_utf8
from cartload.schema import ColumnSpec, TableSpec

MAX_MONEY = Decimal("99999999.99")

# Per type: (raw value, conformed value, value stored by a non-strict load, strict validation result).
CASES = {
    "smallint": [
        (" +007 ", 7, 7, "valid"),
        ("-32768", -32768, -32768, "valid"),
        ("32768", None, 32767, "bad_value"),
        ("-1" + "0" * 40, None, -32768, "bad_value"),
        ("7.5", None, 0, "bad_value"),
        ("7\n", None, 0, "bad_value"),
        ("", None, 0, "bad_value"),
        (None, None, 0, "null_required"),
    ],
    "decimal(10,2)": [
        ("1.005", Decimal("1.01"), Decimal("1.01"), "valid"),
        ("-1.005", Decimal("-1.01"), Decimal("-1.01"), "valid"),
        ("99999999.994", MAX_MONEY, MAX_MONEY, "valid"),
        ("99999999.995", None, MAX_MONEY, "bad_value"),
        ("-" + "9" * 60, None, -MAX_MONEY, "bad_value"),
        ("1e2", None, 0, "bad_value"),
    ],
    "date": [
        (" 2024-02-29 ", date(2024, 2, 29), date(2024, 2, 29), "valid"),
        ("2023-02-29", None, None, "bad_value"),
        ("2023", None, None, "bad_value"),
        ("0000-01-01", None, None, "bad_value"),
        (None, None, None, "null_required"),
    ],
    "varchar(2)": [
        ("NA", "NA", "NA", "valid"),
        ("🚂🚂", "🚂🚂", "🚂🚂", "valid"),
        ("02 ", "02 ", "02", "bad_value"),
        (None, None, "", "null_required"),
    ],
}


def test_schemas_reject_unknown_types_and_keys():
    with pytest.raises(ValueError, match="unsupported type"):
        ColumnSpec("price", "float")
    with pytest.raises(ValueError, match="key"):
        TableSpec("t", ("other",), (ColumnSpec("id", "int"),))


def test_fold_only_lowercases_and_trims_trailing_spaces(spark):
    cases = {
        "Norvia  ": "norvia",
        " A\t ": " a\t",
        "   ": "",
        "ÉIRE": "éire",
        "ΟΔΟΣ ": "οδος",
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(texts_df.select("text", fold("text")).collect()) == cases


def test_encodable_chars_are_latin1_and_windows_1252(spark):
    cases = {"ÿ\x81€’œ": 0, "e\u0301": 1, "🚂 łł": 3, "": 0}
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(texts_df.select("text", count_unencodable_chars("text")).collect())
        == cases
    )


def test_repair_utf8_matches_python_and_is_idempotent(spark):
    # Synthetic four-byte sequences built from the boundary values of UTF-8's byte ranges.
    boundary_bytes = b"A\x80\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4"
    samples = [
        bytes([a, b, c, d])
        for a in boundary_bytes
        for b in boundary_bytes
        for c in boundary_bytes
        for d in b"A\x80"
    ] + ["\ufffd".encode()]
    repaired_df = repair_utf8(
        spark.createDataFrame([(sample,) for sample in samples], "text binary"),
        ["text"],
    )
    expected_texts = [sample.decode(errors="replace") for sample in samples]
    assert repaired_df.collect() == [
        (text, text.encode() != sample) for text, sample in zip(expected_texts, samples)
    ]
    assert repair_utf8(repaired_df, ["text"]).collect() == [
        (text, False) for text in expected_texts
    ]
