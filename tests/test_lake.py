"""Tests for lake tables, upserts, compaction, the catalog and the shared scratch directory."""

import os
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartload.operators.compaction import compact, get_partition_stats
from cartload.plans.warehouse.storage import maintain_lake
from cartload.sources import files
from cartload.sources.lake import Lake
from cartload.sources.scratch import materialize, releasing, new_scratch_path
from tests.support import simulate_new_run, crash_before_publishing, to_sorted_rows


@pytest.fixture
def lake(spark, output_dir):
    return Lake(spark, output_dir)


def make_numbers_df(spark, *pairs):
    return spark.createDataFrame(pairs, "part int, value int")


def test_uncommitted_write_is_not_visible(spark, lake):
    table = lake.table("t").replace(make_numbers_df(spark, (1, 1)), {"batch": 1})
    with crash_before_publishing("t"):
        table.append(make_numbers_df(spark, (2, 2)), {"batch": 2})
    assert (
        to_sorted_rows(table.read()),
        table.mark("batch"),
        len(table.unused_folders()),
    ) == ([(1, 1)], 1, 1)


def test_overwriting_table_from_itself_leaves_only_new_rows(spark, lake):
    original_df = lake.write("t", make_numbers_df(spark, (1, 1)))
    overwritten_df = lake.write("t", original_df.selectExpr("value + 1 AS other"))
    assert (to_sorted_rows(overwritten_df), overwritten_df.columns) == (
        [(2,)],
        ["other"],
    )
    assert (
        to_sorted_rows(spark.read.parquet(f"{lake.root}/t")) == [(2,)]
        and not lake.table("t").unused_folders()
    )


def test_replace_partitions_preserves_other_partitions_and_retains_previous_run_files(
    spark, lake
):
    table = lake.table("t", ["part"]).replace(
        make_numbers_df(spark, (1, 1), (2, 2), (3, 3), (12, 12))
    )
    with simulate_new_run():
        table.replace_partitions(make_numbers_df(spark, (1, 10)), [1, 2])
    assert sorted(to_sorted_rows(table.read())) == [(1, 10), (3, 3), (12, 12)]
    (retained_dir,) = table.unused_folders()
    assert to_sorted_rows(spark.read.parquet(retained_dir)) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("n_moves", range(4))
def test_next_read_completes_commit_interrupted_between_renames(
    spark, lake, output_dir, n_moves
):
    table = lake.table("t", ["part"]).replace(
        make_numbers_df(spark, (1, 1), (2, 2), (3, 3))
    )
    side_effects = [*[mock.DEFAULT] * n_moves, OSError("made-up crash")]
    with mock.patch.object(
        files, "move", wraps=files.move, side_effect=side_effects
    ), pytest.raises(OSError):
        table.replace_partitions(make_numbers_df(spark, (1, 10), (2, 20)), [1, 2])
    assert sorted(to_sorted_rows(lake.read("t"))) == [(1, 10), (2, 20), (3, 3)]
    assert sorted(pq.read_table(f"{output_dir}/t")["value"].to_pylist()) == [3, 10, 20]


def test_write_does_not_overwrite_unmanaged_directory(spark, lake):
    spark.range(3).write.parquet(f"{lake.root}/t")
    with pytest.raises(FileExistsError):
        lake.write("t", spark.range(1))
    assert spark.read.parquet(f"{lake.root}/t").count() == 3


def test_invalid_table_operations_raise(spark, lake):
    table = lake.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_numbers_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="schema"):
        table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(table.manifest())


def test_upsert_replaces_all_rows_for_key(spark, lake):
    table = lake.table("t", key=["part"])
    expected = []
    for step, pairs in enumerate(
        [
            [(1, 1), (1, 2), (2, 3)],
            [(1, 4)],
            [(3, 5), (1, 6), (1, 7)],
            [(2, 8)],
            [(1, 9)],
        ]
    ):
        table.upsert(make_numbers_df(spark, *pairs), {"step": step})
        expected = sorted(
            [pair for pair in expected if pair[0] not in dict(pairs)] + pairs
        )
        assert (to_sorted_rows(lake.read("t")), table.mark("step")) == (expected, step)
    table.upsert(make_numbers_df(spark), deleted=make_numbers_df(spark, (1, 0), (3, 0)))
    assert to_sorted_rows(spark.read.parquet(table.path)) == [(2, 8)]


def test_compaction_sizes_files_per_partition_and_is_crash_safe(spark, lake):
    df = spark.range(60_000, numPartitions=40).selectExpr(
        "int(id % 100 = 0) AS part", "md5(string(id)) AS text"
    )
    table = lake.table("t", ["part"]).replace(df)
    rows_before = to_sorted_rows(table.read())
    with crash_before_publishing("t"):
        compact(table, target_bytes=500_000)
    assert to_sorted_rows(table.read()) == rows_before

    compact(table, target_bytes=500_000)
    file_counts = {
        partition: n for partition, (n, _) in get_partition_stats(table).items()
    }
    assert (
        file_counts["1"] == 1
        and 3 <= file_counts["0"] <= 4
        and to_sorted_rows(table.read()) == rows_before
    )
    manifest = table.manifest()
    compact(table, target_bytes=500_000)
    assert table.manifest() == manifest


def test_maintenance_preserves_rows_and_commit_markers_for_all_table_types(spark, lake):
    tables = [
        lake.table("plain"),
        lake.table("keyed", key=["id"]),
        lake.table("parted", ["name"]),
    ]
    tables.append(lake.table("nested", ["name", "id"]))
    df = spark.createDataFrame(
        [(1, "a/b=c %"), (2, None), (3, "é"), (4, "é")], "id int, name string"
    )
    df = df.withColumn("value", F.col("id") * 2)
    for table in tables:
        table.append(df).append(df, {"batch": 2})
    rows_before = [to_sorted_rows(table.read()) for table in tables]

    with simulate_new_run():
        unused_folders = [
            row.unused_folder for row in maintain_lake(spark, lake.root).collect()
        ]
    assert [to_sorted_rows(table.read()) for table in tables] == rows_before
    assert [len(table.read().inputFiles()) for table in tables] == [1, 1, 3, 4]
    assert all(table.mark("batch") == 2 for table in tables)
    assert unused_folders and not any(
        folder.startswith(table.path) for table in tables for folder in unused_folders
    )


def test_sql_exposes_committed_tables_and_binds_parameters(spark, lake):
    lake.write(
        "names", spark.createDataFrame([("a",), ("x' OR '1'='1",)], "name string")
    )
    with crash_before_publishing("unfinished"):
        lake.write("unfinished", spark.range(1))
    assert lake.table_names() == ["names"]
    assert (
        lake.sql(
            "SELECT * FROM names WHERE name = :name", {"name": "x' OR '1'='1"}
        ).count()
        == 1
    )


def test_sql_preserves_session_temp_views(spark, lake):
    lake.write("shared_name", spark.range(1))
    lake.write("own_name", spark.range(2))
    spark.range(5).createTempView("shared_name")
    result_df = lake.sql("SELECT * FROM shared_name UNION ALL SELECT * FROM own_name")
    assert (result_df.count(), spark.table("shared_name").count()) == (3, 5)
    assert not spark.catalog.tableExists("own_name")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5).select(F.rand()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_releasing_deletes_only_data_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(1))
    with releasing():
        inner_path = materialize(spark.range(1)).inputFiles()[0]
    assert outer_df.count() == 1 and not files.exists(spark, inner_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "step")
