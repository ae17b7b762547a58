"""Tests that upserting scattered keys does not shuffle the whole table for a join."""

from cartload.sources.lake import Lake
from tests.support import to_sorted_rows, measure_shuffled_rows


def test_large_upsert_shuffles_table_only_for_sort(spark, output_dir):
    initial_df = spark.range(-200_000, 200_000).selectExpr(
        "shiftright(id, 1) AS no", "id & 1 AS part", "0 AS value"
    )
    table = Lake(spark, output_dir).table("t", key=["no", "part"]).replace(initial_df)
    updates_df = initial_df.filter(
        "part = 0 AND (no > 45000 OR no % 100 = 0)"
    ).selectExpr("no", "part", "1 AS value")
    assert (
        sum(
            n >= 400_000
            for n in measure_shuffled_rows(spark, lambda: table.upsert(updates_df))
        )
        == 1
    )
    n_updates = updates_df.count()
    assert to_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 400_000 - n_updates),
        (1, n_updates),
    ]
    assert table.read().select("no", "part").distinct().count() == 400_000
