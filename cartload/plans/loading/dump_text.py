"""Inspect SQL dumps without loading them, and export tables as dumps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.dump_syntax import format_tuple
from cartload.naming import build_shop_name_mapping
from cartload.operators.cleaning import repair_utf8
from cartload.operators.counts import assert_reconciled
from cartload.operators.dump_history import detect_schema_drift, diff_snapshots
from cartload.operators.dumps import (
    IS_VALID_TUPLE,
    LINE_KEY,
    parse_dumps,
    rejected_lines,
    find_unsupported_inserts,
)
from cartload.operators.frames import union_all
from cartload.retail import TABLES
from cartload.sources.dump_files import dump_folder, read_dump_lines, write_dump
from cartload.sources.lake import Lake
from cartload.sources.scratch import new_scratch_path
from cartload.sources.tables import SourceTables


def dump_ingest(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Parse valid tuple lines into one row per value, with its table and column name."""
    parsed = parse_dumps(
        read_dump_lines(spark, data_dir), TABLES, build_shop_name_mapping(camel_case)
    )
    # Valid lines always have values. With plain posexplode, Spark would decode each line again to check for that.
    values = parsed.filter(IS_VALID_TUPLE).select(
        *LINE_KEY, "table_name", "column_names", F.posexplode_outer("raw_values")
    )
    return values.select(
        *LINE_KEY,
        (F.col("pos") + 1).alias("position"),
        "table_name",
        F.get("column_names", "pos").alias("column_name"),
        F.col("col").alias("raw_value"),
    )


def dump_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rejected tuple lines with their rejection reasons, so they can be fixed upstream.

    The `rejected_lines` table also stores each line's original bytes. `unread_inserts` lists statements in an
    unsupported format, such as multiple tuples on one line, which only `restore_exports` can parse.
    """
    lake = Lake(spark, output_dir)
    lines = read_dump_lines(spark, data_dir)
    lake.table("unread_inserts").replace(find_unsupported_inserts(lines))
    return lake.write(
        "rejected_lines", rejected_lines(parse_dumps(lines, TABLES))
    ).drop("line_bytes")


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every dump line, replacing invalid UTF-8 with U+FFFD, and flag the repaired lines."""
    repaired = repair_utf8(read_dump_lines(spark, data_dir), ["line_bytes"])
    return repaired.withColumnRenamed("line_bytes", "line_text")


def dump_schema_drift(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Detect column-level drift between a dump's table definitions and the declared schemas."""
    return detect_schema_drift(
        read_dump_lines(spark, data_dir), TABLES, build_shop_name_mapping(camel_case)
    )


def dump_snapshot_diff(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Build a change log by diffing consecutive full dumps, for tables present in both."""
    return diff_snapshots(
        read_dump_lines(spark, data_dir), TABLES, build_shop_name_mapping(camel_case)
    )


def dump_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_id: int = 0,
    dump_date: date | None = None,
) -> DataFrame:
    """Export the eight tables as one dump, verify the round trip, and return each row's tuple text.

    `dump_date` defaults to today, and an existing dump is never overwritten. The job fails if the files do not decode
    to the source values. Blobs that are not valid UTF-8 are hex-encoded, and load jobs need `hex_values` to read
    them.
    """
    tables = SourceTables(spark, data_dir)
    folder = dump_folder(
        output_dir or new_scratch_path(spark, "export"),
        source_id,
        dump_date or date.today(),
    )
    write_dump(tables, TABLES, folder)
    exported = union_all(
        tables[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            format_tuple(spec).alias("tuple_text"),
            F.array(*(F.col(name).cast("string") for name in spec.column_names)).alias(
                "raw_values"
            ),
        )
        for spec in TABLES
    )
    reloaded = parse_dumps(
        read_dump_lines(spark, folder), TABLES, hex_values=True
    ).filter("is_tuple")
    assert_reconciled(
        _compute_checksums(reloaded),
        _compute_checksums(exported),
        f"the dump in {folder} differs from its tables",
    )
    return exported.drop("raw_values")


def _compute_checksums(records: DataFrame) -> DataFrame:
    """Compute each table's row count and a checksum of its values that is independent of row order."""
    row_hash = F.xxhash64(F.array_join("raw_values", "\x1f", "\x00")).cast(
        "decimal(20,0)"
    )
    return records.groupBy("table_name").agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
    )
