"""Validate table presence and row counts against the counts reported by each source."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.naming import build_shop_name_mapping
from cartload.operators.counts import (
    compare_counts,
    compare_named_counts,
    presence_status,
    count_table_rows,
    summarize_checks,
)
from cartload.operators.dumps import (
    FILE,
    FILE_TABLE_KEY,
    build_table_inventory,
    filter_latest_files,
    mark_current,
    parse_dumps,
)
from cartload.retail import TABLE_NAMES, TABLES
from cartload.sources.dump_files import read_dump_lines
from cartload.sources.lake import Lake
from cartload.sources.tables import SourceTables, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each of the eight tables."""
    return count_table_rows(SourceTables(spark, data_dir))


def validate_tables(
    spark: SparkSession, data_dir: str, expected_rows: Mapping[str, int]
) -> DataFrame:
    """Check that each table in `expected_rows` exists in `data_dir` and has exactly the expected row count."""
    tables, counts = SourceTables(spark, data_dir), {}
    for name in expected_rows:
        with suppress(KeyError, FileNotFoundError):
            counts[name] = tables[name].agg(F.count("*").alias("n_rows"))
    return compare_named_counts(spark, counts, expected_rows)


def check_tables_present(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Report each declared table of each dump as ok, empty or missing. No expected counts are needed."""
    lines = read_dump_lines(spark, data_dir)
    expected_tables = (
        lines.select(*FILE)
        .distinct()
        .withColumn("table_name", F.explode(F.lit(TABLE_NAMES)))
    )
    table_counts = expected_tables.join(
        build_table_inventory(
            parse_dumps(lines, TABLES, build_shop_name_mapping(camel_case))
        ),
        FILE_TABLE_KEY,
        "left",
    )
    return table_counts.select(
        *FILE_TABLE_KEY, presence_status("n_rows").alias("status")
    )


def validate_row_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    camel_case: bool = False,
) -> DataFrame:
    """Compare each expected row count with the number of loadable lines in the corresponding dump file."""
    return Lake(spark, output_dir).write(
        "row_count_report", _build_file_report(spark, data_dir, camel_case)
    )


def validation_summary(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Summarize the row count checks in one row per dump: checks passed, checks run and failures."""
    return summarize_checks(_build_file_report(spark, data_dir, camel_case), FILE)


def reconcile_counts(
    spark: SparkSession, data_dir: str, camel_case: bool = False
) -> DataFrame:
    """Dry-run a load and compare the resulting table row counts with each source's latest expected counts."""
    current_counts = mark_current(
        _read_actual_counts(spark, data_dir, camel_case)
    ).filter("is_current")
    expected_counts = with_declared_names(
        read_latest_expected_counts(spark, data_dir), camel_case
    )
    return compare_counts(current_counts, expected_counts, ["source_id", "table_name"])


def read_latest_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `expected_counts` rows with the latest dump date for each source."""
    return filter_latest_files(read_table(spark, data_dir, "expected_counts"))


def expected_counts_for_all_sources(
    lines: DataFrame, expected_rows: Mapping[str, int]
) -> DataFrame:
    """Assign the same per-table expected row counts to the latest dump of every source."""
    counts = F.map_from_arrays(
        F.lit(list(expected_rows)), F.lit(list(expected_rows.values()))
    )
    latest_dumps = lines.groupBy("source_id").agg(F.max("dump_date").alias("dump_date"))
    return latest_dumps.select(
        *FILE,
        F.explode(counts.cast("map<string,bigint>")).alias(
            "table_name", "expected_rows"
        ),
    )


def with_declared_names(expected_counts: DataFrame, camel_case: bool) -> DataFrame:
    """Map `table_name` to the declared name, since expected counts may use the source's table names."""
    return expected_counts.withColumn(
        "table_name", build_shop_name_mapping(camel_case).table(F.col("table_name"))
    )


def _read_actual_counts(
    spark: SparkSession, data_dir: str, camel_case: bool
) -> DataFrame:
    return build_table_inventory(
        parse_dumps(
            read_dump_lines(spark, data_dir),
            TABLES,
            build_shop_name_mapping(camel_case),
        )
    )


def _build_file_report(
    spark: SparkSession, data_dir: str, camel_case: bool
) -> DataFrame:
    expected_counts = with_declared_names(
        read_table(spark, data_dir, "expected_counts"), camel_case
    )
    return compare_counts(
        _read_actual_counts(spark, data_dir, camel_case),
        expected_counts,
        FILE_TABLE_KEY,
    )
