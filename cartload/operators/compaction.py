"""Compact small files and control the file count of lake tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.frames import create_literal_df
from cartload.sources import files
from cartload.sources.lake import NULL_PARTITION, LakeTable

TARGET_FILE_BYTES = 128 * 2**20


def repartition_by_file_count(
    df: DataFrame, partition_col: str, file_counts: Mapping[str, int]
) -> DataFrame:
    """Filter to the partition values in `file_counts` and give each value that many dedicated tasks.

    Rows are assigned round-robin, so `df` must be read directly from files for a retried task to see the same order.
    """
    task_offsets = zip(file_counts, accumulate(file_counts.values(), initial=0))
    task_ranges = (
        {"planned": value, "first_task": offset, "n_tasks": file_counts[value]}
        for value, offset in task_offsets
    )
    plan_df = create_literal_df(df.sparkSession, task_ranges)
    partition_value = F.coalesce(
        F.col(partition_col).cast("string"), F.lit(NULL_PARTITION)
    )
    task_id = F.col("first_task") + F.col("turn") % F.col("n_tasks")
    return (
        df.filter(partition_value.isin(list(file_counts)))
        .withColumn("turn", F.monotonically_increasing_id() + F.spark_partition_id())
        .join(F.broadcast(plan_df), partition_value == F.col("planned"))
        .repartitionById(sum(file_counts.values()), task_id.cast("int"))
        .select(*df.columns)
    )


def compact(table: LakeTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite partitions whose files average under a quarter of the target size, preserving rows and manifest marks.

    Merged files compress better than their inputs, so a partition may need a second pass. An unpartitioned table
    is treated as a single partition.
    """
    manifest = table.manifest()
    table = LakeTable(table.spark, table.path, manifest.partition_by, manifest.key)
    previous_plan = None
    while (
        plan := _compute_target_file_counts(table, target_bytes)
    ) and plan != previous_plan:
        if table.partition_by:
            table.replace_partitions(
                repartition_by_file_count(table.read(), table.partition_by[0], plan),
                plan,
            )
        else:
            table.replace(table.read().repartition(plan[""]), manifest.marks)
        previous_plan = plan


def get_partition_stats(table: LakeTable) -> dict[str, tuple[int, int]]:
    """Return (data file count, bytes) keyed by the first partition column's value, or by '' if unpartitioned."""
    if table.manifest().partition_by:
        partitions = table.partitions().items()
        return {
            value: files.get_folder_usage(table.spark, f"{table.path}/{folder}")
            for value, folder in partitions
        }
    n_files, n_bytes = files.get_folder_usage(table.spark, table.path)
    return {
        "": (
            n_files - len(files.list_matching_paths(table.spark, table.path, "_*")),
            n_bytes,
        )
    }


def _compute_target_file_counts(table: LakeTable, target_bytes: int) -> dict[str, int]:
    return {
        value: max(1, n_bytes // target_bytes)
        for value, (n_files, n_bytes) in get_partition_stats(table).items()
        if n_files > 1 + 4 * n_bytes / target_bytes
    }
