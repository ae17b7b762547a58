"""Small test corpora with edge-case rows, and reference implementations of logic shared by all operators."""

import random
import struct
import zlib
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

from cartload.llm.tokenizer import resolve_vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key row content digest run fingerprint score word count start ids group spans kind held_out".split()
SYLLABLES = {
    "en": "the and ing er th ou st wh ea",
    "de": "sch ung ein ch keit ü ß der",
    "es": "ción os la ñ que ado í",
}


def generate_text(seed, n_words, lang="en"):
    """Generate synthetic words with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows():
    """Return (doc_id, text, lang) tuples with nulls in each column, ties, duplicate rows and IDs, and very long texts."""
    rows = [
        (n, generate_text(n, 5 + 37 * (n % 9), lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    texts = [None, "", " \t\r\n", "12 34 !!", "One", "one  TWO", "a\x0bb\x0cc d"]
    texts += ["ÉCOLE Σ İ 😀 東京 x\x00y", "<|endoftext|>"]
    texts += [
        rows[3][1],
        rows[3][1].replace(" ", " \n"),
        rows[8][1] + " x",
        generate_text("long", 40_000),
        "z" * 30_000,
    ]
    rows += [(100 + n, text, None if n % 2 else "en") for n, text in enumerate(texts)]
    rows += [rows[4], rows[4], (5, "same id, other text", "en")]
    return rows + [(None, rows[6][1], None), (None, "no id", "en"), (-7, "", "de")]


def make_corpus_table(rows, add_conflicting_columns=True):
    ids, texts, langs = (
        [row[index] if index < len(row) else None for row in rows] for index in range(3)
    )
    columns = {
        "doc_id": pa.array(ids, "int64"),
        "text": pa.array(texts, "string"),
        "lang": pa.array(langs, "string"),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["x"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        }
    )


def make_corpus_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang]) rows, with conflicting extra columns and up to three partitions."""
    return spark.createDataFrame(make_corpus_table(rows)).coalesce(3)


def make_benchmark_table(items):
    ids, texts = ([item[index] for item in items] for index in range(2))
    return pa.table(
        {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def write_corpus(folder, rows, benchmark_items=()):
    """Write `documents` as two Parquet files and `benchmark` as one, and return the directory path."""
    (folder / "documents.parquet").mkdir()
    for part in range(2):
        pq.write_table(
            make_corpus_table(rows[part::2]),
            folder / "documents.parquet" / f"part-{part}.parquet",
        )
    pq.write_table(make_benchmark_table(benchmark_items), folder / "benchmark.parquet")
    return str(folder)


def read_texts(folder):
    """Read (doc_id, text) pairs from a corpus directory, replacing null text with an empty string."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return [
        (doc_id, text or "")
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    ]


def is_in_fold(doc_id, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


@cache
def library_ids(vocabulary, text):
    """Return reference token IDs by encoding the full text with the `tokenizers` library."""
    return _load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@cache
def _load_tokenizer(vocabulary):
    return tokenizers.Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
