"""Exact similarity joins. Each generates candidates with an equi-join on keys that every matching pair must share."""

from __future__ import annotations

from fractions import Fraction

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.frames import join_summary
from cartload.operators.ordered import Ordering
from cartload.operators.pairs import ROWS_PER_TILE, count_matches, tiled_join
from cartload.operators.parcels import by_first_of_pair, count_equal_rows
from cartload.sources.scratch import materialize

_DUE_PER_PART = 32
_LONGEST_LIST = 4_096


def find_similar_texts(
    df: DataFrame, max_distance: int, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Find all pairs `id_a` < `id_b` in the same block whose edit `distance` is at most `max_distance`.

    Expects `id`, `block` and `text` columns. Texts are deduplicated before comparison, and the join is tiled to
    handle skew when many texts in a block share a segment.
    """
    texts = materialize(
        df.select("block", "text")
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    similar_pairs = (
        _pass_join_candidates(texts, max_distance, rows_per_tile)
        .select(
            "a", "b", F.levenshtein("text_a", "text_b", max_distance).alias("distance")
        )
        .filter("distance > 0")
        .distinct()
        .unionByName(texts.selectExpr("text_id AS a", "text_id AS b", "0 AS distance"))
    )
    id_mapping = materialize(df.join(texts, ["block", "text"]).select("id", "text_id"))
    pairs_with_left_id = materialize(
        similar_pairs.join(id_mapping.toDF("one", "a"), "a")
    )
    return (
        tiled_join(
            pairs_with_left_id, id_mapping.toDF("other", "b"), "b", rows_per_tile
        )
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS id_a", "greatest(one, other) AS id_b", "distance"
        )
    )


def _pass_join_candidates(texts: DataFrame, k: int, rows_per_tile: int) -> DataFrame:
    """Generate candidate pairs for edit distance k using Pass-Join (Li et al., 2011).

    If a text is split into k + 1 segments, k edits leave at least one intact and shift it by a bounded offset.
    Each text probes for the segments of texts that are up to k characters shorter.
    """

    def segment_key(shift: str) -> Column:
        start, end = (
            f"(({segment}) * length DIV {k + 1})" for segment in ("piece", "piece + 1")
        )
        return F.expr(
            f"xxhash64(block, length, piece, substring(text, {start} + {shift} + 1, {end} - {start})) AS key"
        )

    segments = texts.withColumn("piece", F.expr(f"explode(sequence(0, {k}))"))
    index = segments.withColumn("length", F.char_length("text")).select(
        "block", segment_key("0"), "text_id", "text"
    )
    probes = (
        segments.withColumn("extra", F.expr(f"explode(sequence(0, {k}))"))
        .withColumn("shift", F.expr("explode(sequence(-piece, piece))"))
        .filter(f"abs(extra - shift) <= {k} - piece")
        .withColumn("length", F.char_length("text") - F.col("extra"))
        .select("block", segment_key("shift"), "text_id", "text", "extra")
    )
    sides = index.toDF("block_a", "key", "a", "text_a"), probes.toDF(
        "block_b", "key", "b", "text_b", "extra"
    )
    return (
        tiled_join(*sides, "key", rows_per_tile)
        .filter("block_a = block_b AND (extra > 0 OR a < b)")
        .select("a", "b", "text_a", "text_b")
    )


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Find all pairs `owner_a` < `owner_b` whose Jaccard `similarity` is at least `min_similarity`.

    Expects distinct (`owner`, `item`) rows. Uses prefix filtering (Xiao et al., 2008; Wang et al., 2012), with each
    set sorted by ascending item frequency. If two sets need an overlap of k items, the first third of those precedes
    the other two thirds in both sets. So only items with a long enough suffix are joined, which skips the most
    frequent ones, and a pair must match on that third before `n_shared` is computed. Nearly all matches are false
    positives, so they are counted in compressed batches. Large sets are never collected into one row or task.
    """
    threshold = Fraction(str(min_similarity))
    members = materialize(members)
    sizes = materialize(
        members.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    item_counts = members.groupBy("item").agg(F.count("*").alias("n_owners"))
    items = materialize(
        item_counts.withColumn("item_no", F.monotonically_increasing_id())
    )
    by_frequency = Ordering(["owner"], ["n_owners", "item_no"])
    sets = by_frequency.sliced(
        join_summary(members, sizes, ["owner"], "inner")
        .join(items, "item")
        .drop("item")
    )
    ranked = materialize(
        by_frequency.running_sums(sets, place=F.lit(1)).selectExpr(
            "item_no", "owner", "size", "size - place AS behind"
        )
    )

    def min_overlap_sql(
        size_sql: str, ratio: Fraction = threshold / (1 + threshold)
    ) -> str:
        return f"(({size_sql}) * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"

    def min_suffix_sql(overlap_sql: str) -> str:
        return f"(2 * ({overlap_sql}) DIV 3)"

    small_prefixes = ranked.filter(
        f"behind >= {min_suffix_sql(min_overlap_sql('2 * size'))}"
    )
    large_prefixes = ranked.filter(
        f"behind >= {min_suffix_sql(min_overlap_sql('size', threshold))}"
    )
    min_overlap = min_overlap_sql("small_size + large_size")
    matches = (
        tiled_join(
            small_prefixes.toDF("item_no", "small", "small_size", "small_behind"),
            large_prefixes.toDF("item_no", "large", "large_size", "large_behind"),
            "item_no",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(f"least(small_behind, large_behind) >= {min_suffix_sql(min_overlap)}")
        .selectExpr(
            "small",
            "large",
            f"int({min_overlap} - {min_suffix_sql(min_overlap)}) AS n_due",
        )
    )
    partitioning = by_first_of_pair(
        "small", "large", F.expr(f"n_due DIV {_DUE_PER_PART} + 1")
    )
    # Halve the count because each pair is kept in only one direction.
    n_matches = count_matches(small_prefixes, large_prefixes, "item_no") // 2
    candidates = materialize(
        count_equal_rows(
            matches, n_matches, partitioning, pc.field("count") >= pc.field("n_due")
        )
        .select("small", "large")
        .join(sizes.toDF("small", "small_size"), "small")
        .join(sizes.toDF("large", "large_size"), "large")
    )
    return (
        _with_intersection_size(candidates, ranked)
        .filter(f"n_shared >= {min_overlap}")
        .selectExpr(
            "least(small, large) AS owner_a",
            "greatest(small, large) AS owner_b",
            "n_shared",
            "n_shared / (small_size + large_size - n_shared) AS similarity",
        )
    )


def _with_intersection_size(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `n_shared`, using array intersection for short sets and an item-level join for longer ones."""
    item_arrays = (
        members.filter(F.col("size") <= _LONGEST_LIST)
        .groupBy("owner")
        .agg(F.collect_list("item_no"))
    )
    fits_in_array = F.col("large_size") <= _LONGEST_LIST
    array_overlaps = (
        pairs.filter(fits_in_array)
        .join(item_arrays.toDF("small", "small_items"), "small")
        .join(item_arrays.toDF("large", "large_items"), "large")
        .selectExpr(
            *pairs.columns,
            "bigint(size(array_intersect(small_items, large_items))) AS n_shared",
        )
    )
    oversized_pairs = pairs.filter(~fits_in_array)
    if oversized_pairs.isEmpty():
        return array_overlaps
    return array_overlaps.unionByName(
        oversized_pairs.join(members.selectExpr("owner AS small", "item_no"), "small")
        .join(
            members.selectExpr("owner AS large", "item_no"),
            ["large", "item_no"],
            "left_semi",
        )
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_shared"))
    )
