"""Tests that clustering shuffles rows per text rather than per token."""

from random import Random

from cartload.operators import topics
from cartload.sources.scratch import materialize
from tests.support import to_sorted_rows, measure_shuffled_rows


def test_clustering_avoids_token_shuffle_and_is_independent_of_broadcast_limit(
    spark, monkeypatch
):
    rows = [
        (f"id{n}", [f"{n % 3}-{w}" for w in Random(n).sample(range(20), 12)], 1 + n % 4)
        for n in range(900)
    ]
    texts_df = materialize(
        spark.createDataFrame(
            rows, "id string, words array<string>, weight long"
        ).coalesce(1)
    )
    assignments = []
    shuffle_counts = measure_shuffled_rows(
        spark,
        lambda: assignments.extend(to_sorted_rows(topics.cluster_texts(texts_df, 3))),
    )
    assert (
        len(assignments) == 900
        and len({(int(text_id[2:]) % 3, cluster) for text_id, cluster in assignments})
        == 3
    )
    assert max(shuffle_counts) <= 3 * 900

    monkeypatch.setattr(topics, "_MOST_BROADCAST", 60)
    assert to_sorted_rows(topics.cluster_texts(texts_df, 3)) == assignments
