"""Persist the source tables and the change log to the lake and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.dates import month_start
from cartload.operators.compaction import compact, get_partition_stats
from cartload.operators.counts import compute_control_totals
from cartload.operators.frames import union_all
from cartload.retail import TABLE_NAMES, TABLES
from cartload.session import run_concurrently
from cartload.sources.catalog import Namespace
from cartload.sources.lake import Lake, LakeTable, cluster_for_write
from cartload.sources.tables import SourceTables, Tables, read_table

_BUSINESS_DATE_COLUMNS = {"order_headers": "order_date", "payments": "payment_date"}


def refresh_tables(
    spark: SparkSession, data_dir: str, output_dir: str, namespace: str | None = None
) -> DataFrame:
    """Fully refresh the eight tables in a catalog namespace and return their control totals.

    Both table definitions and data are replaced. Other tables in the namespace are not affected.
    """
    target = Namespace(Lake(spark, output_dir), namespace)
    _refresh_tables(target, SourceTables(spark, data_dir))
    return compute_control_totals(
        {name: target.read(name) for name in TABLE_NAMES}, TABLES
    )


def replace_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh the tables twice and return control totals, to show that `refresh_tables` is idempotent."""
    target = Namespace(Lake(spark, output_dir), namespace)
    _refresh_tables(target, SourceTables(spark, data_dir))
    return refresh_tables(spark, data_dir, target.lake.root, target.name)


def lake_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight tables to the lake, partitioning orders and payments by year, and return row counts."""
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)

    def write_and_count(name: str) -> DataFrame:
        if name in _BUSINESS_DATE_COLUMNS:
            dated_df = tables[name].withColumn(
                "business_year", F.year(_BUSINESS_DATE_COLUMNS[name])
            )
            counts_df = (
                lake.write(name, dated_df, ["business_year"])
                .groupBy("business_year")
                .count()
            )
        else:
            counts_df = lake.write(name, tables[name]).groupBy().count()
        return counts_df.withColumn("table_name", F.lit(name))

    all_counts_df = union_all(run_concurrently(spark, write_and_count, TABLE_NAMES))
    return all_counts_df.select(
        "table_name", "business_year", F.col("count").alias("n_rows")
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the change log with one file per received date, then compact each monthly partition.

    All rows are preserved, including duplicate deliveries. Returns per-month statistics after compaction.
    """
    change_log = Lake(spark, output_dir).table("change_log", ["change_month"])
    write_daily_change_files(read_table(spark, data_dir, "order_changes"), change_log)
    compact(change_log)
    map_args = [
        F.lit(arg)
        for month, (n_files, _) in get_partition_stats(change_log).items()
        for arg in (month, n_files)
    ]
    n_files = F.create_map(*map_args).cast("map<string,bigint>")[
        F.col("change_month").cast("string")
    ]
    return (
        change_log.read()
        .groupBy("change_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("change_id").alias("n_changes"),
            F.count_distinct(F.to_date("received_at")).alias("n_receipt_days"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn("n_files", n_files)
    )


def maintain_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compact small files in every lake table and return the folders that are no longer referenced.

    Requires exclusive access to the lake. The returned folders are left for a retention policy to expire.
    """
    lake = Lake(spark, lake_dir)
    unused_folders = []
    for name in lake.table_names():
        compact(lake.table(name))
        unused_folders += [
            (name, folder) for folder in lake.table(name).unused_folders()
        ]
    return spark.createDataFrame(
        unused_folders, "table_name string, unused_folder string"
    )


def write_daily_change_files(changes_df: DataFrame, target: LakeTable) -> None:
    """Write changes partitioned by `change_month`, with a separate file for each received date.

    Spark rebalances the tasks: low-volume days are coalesced into one task, and oversized days are split across several.
    """
    dated_df = changes_df.withColumns(
        {"change_month": month_start("changed_at"), "day": F.to_date("received_at")}
    )
    target.replace(cluster_for_write(dated_df, ["change_month", "day"]), files_by="day")


def _refresh_tables(target: Namespace, tables: Tables) -> None:
    run_concurrently(
        target.spark, lambda name: target.replace(name, tables[name]), TABLE_NAMES
    )
