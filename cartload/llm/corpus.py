"""Document schema and conventions shared by all operators in this package.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless an operator states otherwise:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- Null `doc_id` values are preserved and sort last.
- Rows with the same id and text are duplicates of one document. Rows that share only the id are distinct documents.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY = "doc_key"

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]++|(?<!\x20))"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def doc_key() -> Column:
    """Build the document join key: a non-null struct that contains `doc_id` and sorts by it, nulls last."""
    has_no_id = F.isnull("doc_id").alias("has_no_id")
    text_hash = F.xxhash64(sanitize_text()).alias("text_hash")
    return F.struct(has_no_id, doc_id(), text_hash).alias(DOC_KEY)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `n_folds` equals `fold`. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def keep_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row per document whose `DOC_KEY` is in `keys_to_keep`. The text is shuffled only once."""
    return (
        _join_on_doc_key(docs, keys_to_keep, "left_semi")
        .dropDuplicates([DOC_KEY])
        .select("row.*")
    )


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return all rows whose `DOC_KEY` is not in `keys_to_drop`."""
    return _join_on_doc_key(docs, keys_to_drop, "left_anti").select("row.*")


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Materialized keys have nullable fields. An implicit cast in the join would prevent downstream shuffle reuse.
    join_key = doc_key().cast(keys.schema[DOC_KEY].dataType).alias(DOC_KEY)
    return docs.select(join_key, F.struct("*").alias("row")).join(keys, DOC_KEY, how)
