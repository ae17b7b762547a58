"""Ingest dumps, staged rows and order changes into the lake as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.naming import build_shop_name_mapping
from cartload.operators.conform import screen
from cartload.operators.dumps import (
    FILE,
    FILE_TABLE_KEY,
    IS_VALID_TUPLE,
    LINE_KEY,
    build_table_inventory,
    mark_current,
    parse_dumps,
    rejected_lines,
)
from cartload.operators.frames import join_summary, union_all
from cartload.operators.records import (
    bind_columns,
    partition_by_table,
    parse_staged_rows,
)
from cartload.retail import TABLE_NAMES, TABLES
from cartload.schema import TableSpec
from cartload.session import run_concurrently
from cartload.sources.dump_files import read_new_dumps, stream_dump_arrivals
from cartload.sources.lake import Lake
from cartload.sources.scratch import materialize
from cartload.sources.tables import stream_table
from cartload.streaming.batches import (
    MicroBatch,
    run_available_batches,
    deduplicate_stream,
)


def stream_dump_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    camel_case: bool = False,
) -> DataFrame:
    """Load dumps incrementally, so each source's tables reflect its latest dump even when older ones arrive late.

    A dump may span any number of files but must be complete on arrival. Loads are append-only; use
    `read_current_dump_rows` to get the current rows. Returns a summary per source and table.
    """
    lake = Lake(spark, output_dir)
    inventory_table = lake.table("arrived_holdings")
    rows_table = lake.table("arrived_rows", ["table_name"])
    loaded_dumps = lake.table("arrived_dumps", key=FILE)

    def write_batch(batch: MicroBatch) -> None:
        lines = read_new_dumps(
            spark,
            data_dir,
            batch.rows,
            loaded_dumps.read() if loaded_dumps.exists() else None,
        )
        parsed_df = materialize(
            parse_dumps(lines, TABLES, build_shop_name_mapping(camel_case))
        )
        batch.append(lake.table("arrived_rejects"), rejected_lines(parsed_df))
        new_inventory = build_table_inventory(parsed_df)
        inventory = (
            new_inventory.unionByName(inventory_table.read())
            if inventory_table.exists()
            else new_inventory
        )
        current_df = _filter_to_current_files(
            parsed_df.filter(IS_VALID_TUPLE), inventory
        )
        batch.append(
            rows_table,
            current_df.select(*LINE_KEY, "table_name", "column_names", "raw_values"),
            sort_by=LINE_KEY,
        )
        # Committing the inventory makes the new rows visible to readers, so mark the dumps as loaded only afterwards.
        batch.append(inventory_table, new_inventory)
        batch.append(loaded_dumps, lines.select(*FILE).distinct())

    run_available_batches(
        stream_dump_arrivals(spark, data_dir, files_per_batch),
        lake,
        "dump_loads",
        write_batch,
        stored=False,
    )
    row_counts = rows_table.read().groupBy(*FILE_TABLE_KEY).count()
    return (
        mark_current(inventory_table.read())
        .withColumn(
            "n_files", F.count("*").over(Window.partitionBy("source_id", "table_name"))
        )
        .filter("is_current")
        .join(row_counts, FILE_TABLE_KEY, "left")
        .selectExpr(
            "source_id",
            "table_name",
            "dump_date",
            "n_files",
            "coalesce(count, 0) AS n_rows",
            "n_rejected",
        )
    )


def read_current_dump_rows(lake: Lake) -> DataFrame:
    """Read the decoded rows written by `stream_dump_loads`, keeping only the latest file per source and table."""
    return _filter_to_current_files(
        lake.read("arrived_rows"), lake.read("arrived_holdings")
    )


def stream_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming staged rows, appending valid ones to their typed tables and quarantining the rest in raw form.

    Key constraints are not checked. Returns the validation result of every row, read back from both outputs.
    """
    lake = Lake(spark, output_dir)
    quarantine_table = lake.table("gate_quarantine")
    raw_columns = ["row_id", "table_name", "cells"]

    def write_batch(batch: MicroBatch) -> None:
        records = partition_by_table(batch.rows)

        def validate_and_append(spec: TableSpec) -> DataFrame:
            checked_df = screen(bind_columns(records, spec, raw_columns), spec)
            valid_df = checked_df.filter("verdict = 'valid'").selectExpr(
                *spec.column_names, "row_id"
            )
            batch.append(lake.table(spec.name), valid_df)
            return checked_df.filter("verdict != 'valid'").select(
                *raw_columns, "verdict", "first_bad_column"
            )

        unknown_df = records.filter("declared_table IS NULL").selectExpr(
            *raw_columns, "'unknown_table' AS verdict"
        )
        batch.append(
            quarantine_table,
            union_all(
                [*run_concurrently(spark, validate_and_append, TABLES), unknown_df]
            ),
        )

    staged_df = stream_table(spark, data_dir, "staged_rows", files_per_batch)
    run_available_batches(
        parse_staged_rows(staged_df, TABLES),
        lake,
        "quality_gate",
        write_batch,
        stored=False,
    )
    valid_dfs = [
        lake.read(name).selectExpr(
            "row_id", f"{name!r} AS table_name", "'valid' AS verdict"
        )
        for name in TABLE_NAMES
    ]
    return union_all([quarantine_table.read().drop("cells"), *valid_dfs])


def stream_change_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest deduplicated order changes, partitioned by change date, and flag those received over 24 hours late."""
    lake = Lake(spark, output_dir)
    changes_table = lake.table("landed_changes", ["change_date"])
    changes = (
        deduplicate_stream(
            stream_table(spark, data_dir, "order_changes", files_per_batch), "change_id"
        )
        .withColumn("change_date", F.to_date("changed_at"))
        .withColumn("is_late", F.expr("received_at > changed_at + INTERVAL 24 HOURS"))
    )
    run_available_batches(
        changes,
        lake,
        "change_landing",
        lambda batch: batch.append(changes_table, batch.rows),
    )
    return changes_table.read().select(
        "change_id",
        "order_number",
        "op",
        "status",
        "changed_at",
        "change_date",
        "is_late",
    )


def _filter_to_current_files(df: DataFrame, inventory: DataFrame) -> DataFrame:
    current_files = materialize(
        mark_current(inventory).filter("is_current").select(*FILE_TABLE_KEY)
    )
    return join_summary(df, current_files, FILE_TABLE_KEY, "left_semi")
