"""Count tokens with a cache keyed by content digest, so identical content is tokenized once within and across runs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.batches import map_texts
from cartload.llm.corpus import (
    DOC_KEY,
    doc_key,
    keep_documents,
    normalize_whitespace,
    sanitize_text,
)
from cartload.llm.tokenizer import Tokenizer
from cartload.operators.frames import join_summary
from cartload.sources import files
from cartload.sources.scratch import materialize, materialize_with_metric


class TokenCountCache:
    """A Parquet cache of token counts, keyed by content digest and partitioned by tokenizer version.

    The cache is append-only and entries are immutable. Failed or concurrent runs can at worst write duplicate entries.
    """

    _SCHEMA = "content_digest binary, n_tokens long"

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer) -> None:
        self._spark = spark
        self._path = f"{folder}/tokenizer_digest={tokenizer.version}"

    def read(self) -> DataFrame:
        """Return the cached entries, or an empty DataFrame if there are none."""
        if not files.exists(self._spark, self._path):
            return self._spark.createDataFrame([], self._SCHEMA).limit(0)
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)

    def append(self, counts: DataFrame) -> None:
        """Append entries to the cache."""
        counts.write.mode("append").parquet(self._path)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every input row, including duplicates.

    Both counts are 0 for null or empty text. Content is normalized only in ways that preserve its token count: null
    becomes empty, and whitespace runs collapse to one space if the tokenizer ignores them. Its SHA-256 is then looked
    up in the cache for this tokenizer version. One document per distinct cache miss is tokenized and its count
    appended. If there are no cache misses, no text is shuffled.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)
    content = (
        normalize_whitespace(sanitize_text())
        if tokenizer.ignores_spacing
        else sanitize_text()
    )
    digest = F.unhex(F.sha2(content, 256)).alias("content_digest")
    digests = materialize(
        docs.select(
            doc_key(),
            F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
            digest,
        )
    )

    distinct_digests = digests.groupBy("content_digest").agg(
        F.min(DOC_KEY).alias(DOC_KEY)
    )
    cache_misses, n_misses = materialize_with_metric(
        distinct_digests.join(cache.read(), "content_digest", "left_anti"), F.count("*")
    )
    if n_misses:
        n_tokens = map_texts(
            sanitize_text(),
            lambda texts: tokenizer.encode(texts).value_lengths(),
            pa.int64(),
        )
        cache.append(
            keep_documents(docs.select("doc_id", "text"), cache_misses).select(
                digest, n_tokens.alias("n_tokens")
            )
        )

    counts = (
        cache.read().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_summary(digests, counts, ["content_digest"]).select(
        f"{DOC_KEY}.doc_id", "n_bytes", "n_tokens"
    )
