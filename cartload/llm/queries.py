"""Queries that run each operator on the tables in a data directory, using production settings.

The directory contains `documents` (doc_id, text, lang), `pages` (page_id, url, html) and `benchmark` (item_id, text).
Vocabulary files are read from `tokenizer_dir`, which defaults to the directory set in `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.corpus import in_fold, read_input
from cartload.llm.decontamination import flag_contaminated
from cartload.llm.exact_dedup import find_exact_duplicates
from cartload.llm.language import LanguageProfiles, identify_languages
from cartload.llm.lm_scoring import score_documents
from cartload.llm.near_dedup import find_near_duplicates
from cartload.llm.packing import pack_documents
from cartload.llm.pii.candidates import CANDIDATE_GENERATORS, PII_KINDS
from cartload.llm.pii.detection import SpanClassifier, detect_pii
from cartload.llm.pii.examples import generate_labelled_examples
from cartload.llm.token_counts import count_tokens
from cartload.llm.token_files import write_token_store
from cartload.llm.tokenizer import ID_BYTES, Tokenizer, resolve_vocabulary_path
from cartload.llm.web.extraction import extract_main_text, fit_to_markup
from cartload.sources.scratch import new_scratch_path

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2_048


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: emails, IP addresses, card numbers, phone numbers, SSNs and IBANs.

    The counts and `base_sha256` cover only the rule-based spans. `spans` also includes those the classifier accepts.
    """
    detections = detect_pii(
        read_input(spark, data_dir, "documents"),
        SpanClassifier.fit(generate_labelled_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *(
            count_base_spans(generator.kind)
            for generator in CANDIDATE_GENERATORS
            if generator.is_base
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents to random-access token files, then read back each one's offset, length and checksum."""
    tokenizer = Tokenizer(
        spark, resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    store_path = output_dir or new_scratch_path(spark, "tokens")
    store = write_token_store(
        read_input(spark, data_dir, "documents"), tokenizer, end_id, store_path
    )
    n_tokens_expr = f"length(ids) DIV {ID_BYTES} AS n_tokens"
    return store.documents().selectExpr(
        "doc_id", "start", n_tokens_expr, "crc32(ids) AS ids_crc32"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_input(spark, data_dir, "pages")
    return extract_main_text(pages, fit_to_markup(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using profiles fitted on three quarters of the documents."""
    docs = read_input(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_profiles(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack the documents into as few training sequences as possible and return each chunk's sequence and offset."""
    return build_sequence_layout(
        read_input(spark, data_dir, "documents"), tokenizer_dir, sequence_length
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    limit: int = 1_024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over `limit` tokens.

    Reuse `cache_dir` across runs to tokenize only new content. If it is omitted, the run starts with an empty cache.
    """
    tokenizer = Tokenizer(
        spark, resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    cache_path = cache_dir or new_scratch_path(spark, "token-counts")
    counts = count_tokens(
        read_input(spark, data_dir, "documents"), tokenizer, cache_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain evaluation benchmark items and list the matching items."""
    return flag_contaminated(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def lm_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under a subword model fitted on six sevenths of the documents."""
    path = resolve_vocabulary_path(SCORING_VOCABULARY, tokenizer_dir)
    return score_documents(
        read_input(spark, data_dir, "documents"), path, held_out=in_fold(7, 2)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and identify the document to keep in each group."""
    return find_exact_duplicates(read_input(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates as connected components of SimHash fingerprints within a Hamming distance of two."""
    groups = find_near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit the profiles used by `language_id` on the training split of `docs`."""
    return LanguageProfiles.fit(docs.filter(~_is_language_holdout()))


def build_sequence_layout(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Build the `packed_sequences` layout for any DataFrame of documents."""
    tokenizer = Tokenizer(
        docs.sparkSession, resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    layout = pack_documents(
        docs, tokenizer, end_id=0, sequence_length=sequence_length
    ).layout
    return layout.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _is_language_holdout() -> Column:
    return in_fold(4, 2)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries grouped by kind. Expects spans sorted by start."""

    def format_spans_of_kind(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return F.concat_ws(",", *map(format_spans_of_kind, PII_KINDS))
