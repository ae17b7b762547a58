"""Cluster short texts by spherical k-means on TF-IDF. Vectors and centroids are DataFrames, so any vocabulary fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.frames import scalar_aggregate
from cartload.sources.scratch import (
    checkpoint_iteration,
    materialize,
    materialize_with_metric,
    release,
)

_MIN_GAIN = 0.01
_FIXED_POINT_SCALE = 1e9
# Maximum number of centroid values to broadcast for the most frequent words.
_MOST_BROADCAST = 500_000


def cluster_texts(texts: DataFrame, n_clusters: int) -> DataFrame:
    """Return each text's `id` and its 1-based `cluster`.

    Expects materialized rows with a unique `id`, distinct `words` and a `weight`. The weight applies to both word
    frequencies and centroids. Texts that share no word with any centroid are assigned to the last cluster.
    Iteration continues while the fit improves by more than 1%.
    """
    by_weight = texts.select("id", "weight", "words").orderBy("weight", "id")
    indexed = materialize(
        by_weight.withColumn("wording", F.monotonically_increasing_id())
    )
    occurrences = indexed.select("wording", "weight", F.explode("words").alias("word"))
    vocabulary, has_rare = _build_vocabulary(
        occurrences,
        scalar_aggregate(texts, F.sum("weight")),
        _MOST_BROADCAST // n_clusters,
    )

    def join_lookup(entries: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        """Join to a per-word lookup table, broadcasting common words so that nearly all entries avoid a shuffle."""
        common = lookup_df.filter("is_common")
        matched = entries.join(F.broadcast(common), key)
        unmatched = entries.join(F.broadcast(common.select(key)), key, "left_anti")
        return (
            matched.unionByName(unmatched.join(lookup_df.filter("NOT is_common"), key))
            if has_rare
            else matched
        )

    vectors = materialize(
        _build_unit_vectors(join_lookup(occurrences, vocabulary, "word"))
    )
    clusters = range(1, n_clusters + 1)

    def assign_clusters(centroids: DataFrame) -> DataFrame:
        cosines = F.array(
            *(_fixed_point_sum(f"value * at_{cluster}") for cluster in clusters)
        )
        return (
            join_lookup(
                vectors.selectExpr("wording", "weight", "inline(entries)"),
                centroids,
                "word_no",
            )
            .groupBy("wording", "weight")
            .agg(cosines.alias("cosines"))
            .selectExpr(
                "wording",
                "int(array_position(cosines, array_max(cosines))) AS cluster",
                "array_max(cosines) * weight AS fit",
            )
        )

    def with_cluster(df: DataFrame, assignments: DataFrame) -> DataFrame:
        return df.join(assignments, "wording", "left").fillna(n_clusters, "cluster")

    centroids = _compute_centroids(
        vectors.join(
            _select_initial_centroids(vectors, indexed, n_clusters), "wording"
        ),
        vocabulary,
        clusters,
    )
    assignments, fit = materialize_with_metric(assign_clusters(centroids), F.sum("fit"))
    previous_fit = 0.0
    while fit and fit > (1 + _MIN_GAIN) * previous_fit:
        release(centroids)
        centroids, previous_fit = (
            _compute_centroids(
                with_cluster(vectors, assignments), vocabulary, clusters
            ),
            fit,
        )
        assignments, fit = checkpoint_iteration(
            assignments, assign_clusters(centroids), F.sum("fit")
        )
    return with_cluster(indexed, assignments).select("id", "cluster")


def _build_vocabulary(
    occurrences: DataFrame, total_weight: Column, n_common: int
) -> tuple[DataFrame, bool]:
    """Return each word's id, IDF and top-weighted text (`commonest`), and whether there are over `n_common` words."""
    words = materialize(
        occurrences.groupBy("word")
        .agg(F.sum("weight").alias("frequency"), F.max("wording").alias("commonest"))
        .withColumns(
            {
                "word_no": F.monotonically_increasing_id(),
                "value": F.log1p(total_weight / F.col("frequency")),
            }
        )
    )
    common = (
        words.orderBy(F.desc("frequency"), "word")
        .limit(n_common)
        .selectExpr("word_no", "true AS is_common")
    )
    vocabulary = words.join(common, "word_no", "left").fillna(False, "is_common")
    return materialize_with_metric(vocabulary, F.expr("count_if(NOT is_common) > 0"))


def _build_unit_vectors(weighted_words: DataFrame) -> DataFrame:
    """Build each text's L2-normalized `entries` and the `own_share` of words found in no higher-weighted text."""
    share_sql = f"IF(e.is_own, floor((e.value / length) * (e.value / length) * {_FIXED_POINT_SCALE}D + 0.5), 0)"
    return (
        weighted_words.groupBy("wording", "weight")
        .agg(
            F.expr(
                "collect_list(struct(word_no, value, wording = commonest AS is_own)) AS entries"
            )
        )
        .withColumn(
            "length",
            F.expr(
                "sqrt(aggregate(entries.value, 0D, (total, value) -> total + value * value))"
            ),
        )
        .selectExpr(
            "wording",
            "weight",
            f"aggregate(entries, 0L, (total, e) -> total + {share_sql}) / {_FIXED_POINT_SCALE}D AS own_share",
            "transform(entries, e -> struct(e.word_no AS word_no, e.value / length AS value)) AS entries",
        )
    )


def _select_initial_centroids(
    vectors: DataFrame, indexed: DataFrame, n_clusters: int
) -> DataFrame:
    """Select seed texts, preferring those with a high weight and little word overlap with higher-weighted texts."""
    sort_order = [F.desc("merit"), F.asc("id")]
    scores = vectors.select(
        "wording", (F.col("weight") * F.col("own_share") ** 2).alias("merit")
    )
    seeds = (
        scores.join(indexed.select("wording", "id"), "wording")
        .orderBy(*sort_order)
        .limit(n_clusters)
    )
    return seeds.select(
        "wording", F.row_number().over(Window.orderBy(*sort_order)).alias("cluster")
    )


def _compute_centroids(
    assigned_vectors: DataFrame, vocabulary: DataFrame, clusters: range
) -> DataFrame:
    """Materialize centroids as columns `at_1`, `at_2`, etc., one row per word; null where a centroid lacks the word."""
    entries = assigned_vectors.selectExpr("cluster", "weight", "inline(entries)")
    totals, norms = materialize_with_metric(
        entries.groupBy("cluster", "word_no").agg(
            _fixed_point_sum("weight * value").alias("value")
        ),
        F.expr(
            f"struct({', '.join(f'sqrt(sum(IF(cluster = {n}, value * value, NULL)))' for n in clusters)})"
        ),
    )
    components = (
        F.expr(f"max(IF(cluster = {n}, value, NULL)) / {norm or 1!r}D AS at_{n}")
        for n, norm in zip(clusters, norms)
    )
    centroids = (
        totals.groupBy("word_no")
        .agg(*components)
        .join(vocabulary.select("word_no", "is_common"), "word_no")
    )
    materialized = materialize(centroids)
    release(totals)
    return materialized


def _fixed_point_sum(value: str) -> Column:
    """Sum in fixed point with nine decimal places, so that the result does not depend on summation order."""
    return F.expr(
        f"sum(floor({value} * {_FIXED_POINT_SCALE}D + 0.5)) / {_FIXED_POINT_SCALE}D"
    )
