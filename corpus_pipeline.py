"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last stage
filter rows and leave the columns unchanged. See `cartload.llm.corpus` for how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.llm.corpus import read_input
from cartload.llm.decontamination import drop_contaminated
from cartload.llm.exact_dedup import drop_exact_duplicates
from cartload.llm.language import drop_unidentified
from cartload.llm.near_dedup import drop_near_duplicates
from cartload.llm.queries import fit_language_profiles, build_sequence_layout
from cartload.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the document labels, and drop texts that are null, lack letters or match no profile."""
    return drop_unidentified(docs, fit_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, including repeated rows, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint, and keep only the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of at most 2,048 tokens."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output in the checkpoint directory."""
    df = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = df
        df = materialize(stage(spark, df, sf_dir))
        release(previous_df)
    return df
