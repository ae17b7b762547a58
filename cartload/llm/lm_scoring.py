"""Score documents by their probability under a subword model and a word-level baseline.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices, and its marginal
probability is the product of theirs. Each distinct word is therefore scored only once. A bounded set of the most
frequent words is broadcast for map-side lookup, since these hot keys would skew a join. The remaining words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
)
from cartload.llm.corpus import doc_id, sanitize_text
from cartload.llm.subword_lattice import END_TOKEN, PieceModel
from cartload.sources.scratch import materialize, materialize_with_metric

MAX_BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_LENGTH = 40
_MEASURES = ["n_known", "base_score", "score"]
_PARTIAL_SUMS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        *((name, pa.float64()) for name in _MEASURES),
        ("rare_words", pa.list_(pa.string())),
    ]
)


def score_documents(
    docs: DataFrame,
    vocabulary_path: str,
    held_out: Column,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row, including duplicates.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null or empty text produces
    only the end token. The result contains `doc_id`, `held_out`, and:

    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training token count);
    - `base_score`, the log10 probability under a word-level unigram model with add-one smoothing;
    - `score`, the log10 probability under the `PieceModel`, marginalized over all segmentations.

    With no training rows, `n_known` and `base_score` are 0 and all pieces are equally likely. At most
    `max_broadcast_words` short words are broadcast; this limit does not affect the scores.
    """
    rows = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), sanitize_text()
    )
    partial_counts = map_batches(
        rows.drop("doc_id"), _count_words, "word string, count long"
    )
    totals = F.struct(
        F.sum("count"),
        F.expr("count_if(count > 0)"),
        F.expr(f"sum(IF(word = '{END_TOKEN}', count, 0))"),
    )
    counts, metrics = materialize_with_metric(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), totals
    )
    n_train, n_distinct, n_end_tokens = (total or 0 for total in metrics)

    model = PieceModel.from_file(vocabulary_path, counts)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_words(words: pa.Array) -> Iterator[float]:
        return map(broadcast_model.value.log10_probability, words.to_pylist())

    def build_measures(count: Column, score: Column) -> dict[str, Column]:
        base_score = F.log10((count + 1) / (n_train + n_distinct + 1))
        return {
            "n_known": (count > 0).cast("double"),
            "base_score": base_score,
            "score": score,
        }

    word_scores = materialize(
        counts.withColumn("score", map_texts(F.col("word"), score_words, pa.float64()))
    )
    word_measures = build_measures(F.col("count"), F.col("score"))
    end_measures = build_measures(
        F.lit(n_end_tokens), F.lit(model.log10_probability(END_TOKEN))
    )
    partial_sums = _sum_frequent_word_scores(
        rows,
        _select_frequent_words(word_scores, max_broadcast_words)
        .withColumns(word_measures)
        .drop("count"),
    )
    rare_sums = (
        partial_sums.select("row_no", F.explode("rare_words").alias("word"))
        .join(word_scores, "word")
        .groupBy("row_no")
        .agg(
            F.struct(
                *(F.sum(measure).alias(name) for name, measure in word_measures.items())
            ).alias("rare")
        )
    )
    total = {
        name: F.col(name)
        + F.coalesce(F.col("rare")[name], F.lit(0))
        + end_measures[name]
        for name in _MEASURES
    }
    return partial_sums.join(rare_sums, "row_no", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        total["n_known"].cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        total["base_score"].alias("base_score"),
        total["score"].alias("score"),
    )


def _select_frequent_words(words: DataFrame, word_budget: int) -> DataFrame:
    """Select short words using the lowest power-of-two count threshold that keeps at most `word_budget` of them."""
    short_words = words.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequency_bucket = F.floor(F.log2(F.col("count") + 1))
    min_bucket = 64
    for bucket, n_words in sorted(
        short_words.groupBy(frequency_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        word_budget -= n_words
        if word_budget >= 0:
            min_bucket = bucket
    return short_words.filter(frequency_bucket >= min_bucket)


def _sum_frequent_word_scores(rows: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Materialize each row's sums over frequent words and its list of remaining words, keyed by `row_no`."""
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )

    def compute_partial_sums(texts: pa.Array) -> pa.StructArray:
        words, text_indices = _words(texts)
        positions = (
            pc.index_in(words, broadcast_lookup.value["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        # Rare words have index -1, which selects the appended zero.
        word_measures = (
            np.append(broadcast_lookup.value[name].to_numpy(), 0)[positions]
            for name in _MEASURES
        )
        sums = [
            np.bincount(text_indices, values, len(texts)).astype(float)
            for values in word_measures
        ]
        n_rare = np.bincount(text_indices[positions < 0], minlength=len(texts))
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), words.filter(positions < 0).cast(pa.string())
        )
        n_words = np.bincount(text_indices, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [n_words, *sums, rare_words], fields=list(_PARTIAL_SUMS_TYPE)
        )

    partial_sums = rows.select(
        "doc_id",
        "held_out",
        map_texts(F.col("text"), compute_partial_sums, _PARTIAL_SUMS_TYPE).alias(
            "sums"
        ),
    )
    return materialize(
        partial_sums.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "held_out",
            "sums.*",
        )
    )


def _count_words(batches: Batches) -> Batches:
    """Yield training token counts for each batch slice. Held-out words are kept with count 0 so they get scored."""
    for rows in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        words, text_indices = _words(rows["text"])
        is_training = pc.invert(rows["held_out"]).cast(pa.int64())
        occurrences = pa.table({"word": words, "count": is_training.take(text_indices)})
        counts = occurrences.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from counts.select(["word", "count_sum"]).rename_columns(
            occurrences.column_names
        ).to_batches()
        yield pa.record_batch(
            {"word": [END_TOKEN], "count": [pc.sum(is_training)]}, occurrences.schema
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        tokens.value_parent_indices().filter(is_word).to_numpy(),
    )
