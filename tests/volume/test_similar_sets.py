"""Tests that random overlaps add little shuffle volume and Jaccard similarity is exact for any set size."""

from itertools import combinations
from random import Random

import pyarrow.compute as pc

from cartload.operators import similarity
from tests.support import sort_rows, to_sorted_rows, measure_shuffled_rows


def make_members_df(spark, sets):
    sets_df = spark.createDataFrame(
        [(owner, list(items)) for owner, items in enumerate(sets)], ["owner", "items"]
    )
    return sets_df.selectExpr("owner", "explode(items) AS item")


def test_random_overlaps_are_not_shuffled_individually(spark):
    members_df = make_members_df(
        spark, [Random(owner).sample(range(1_500), 60) for owner in range(900)]
    )
    assert (
        max(
            measure_shuffled_rows(
                spark,
                lambda: similarity.find_similar_sets(members_df, 0.2, 5).collect(),
            )
        )
        < 3 * 900 * 60
    )


def test_similarity_is_exact_for_sets_exceeding_max_list_length(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_LONGEST_LIST", 12)
    sets = [set(Random(size).sample(range(50), size)) for size in range(5, 30)]
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    actual_df = similarity.find_similar_sets(make_members_df(spark, sets), 0.2, 5)
    assert to_sorted_rows(actual_df) == sort_rows(
        pair for pair in pairs if pair[3] >= 0.2
    )
