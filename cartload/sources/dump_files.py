"""Read and write SQL dumps as text files.

A dump is stored in `.../source_id=<number>/dump_date=<yyyy-MM-dd>/`, as a single file or as part files ordered by
path. A single file outside this layout defaults to source 0 and date 1970-01-01. Multiple files outside it are
rejected, because there is no way to tell which source they came from or whether they belong to the same dump.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.dump_syntax import format_insert_header, format_tuple
from cartload.operators.frames import union_all
from cartload.retail import SCHEMAS
from cartload.schema import TableSpec
from cartload.sources import files
from cartload.sources.lookups import build_key_range_filter
from cartload.sources.scratch import materialize, materialize_with_metric
from cartload.sources.tables import build_stream_reader, read_table, stream_table

# Split lines on LF only, because a bare CR may be part of a value.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT_KEY = ["file_path", "file_block_start"]
_DUMP_KEY = ["source_id", "dump_date"]
_DUMP_FOLDER_PATTERN = "^(.*/source_id=[^/]+/dump_date=[^/]+)/"
_TUPLES_PER_STATEMENT = 1_000


def read_dump_lines(
    spark: SparkSession, path: str, table_name: str = "dump_lines"
) -> DataFrame:
    """Read all dump lines at `path` from the Parquet table `table_name` if it exists, otherwise from text files."""
    if files.exists(spark, f"{path}/{table_name}.parquet"):
        return read_table(spark, path, table_name)
    return _read_text(spark, [path])


def stream_dump_arrivals(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the keys or file paths of dumps arriving at `path`, possibly with duplicates. See `read_new_dumps`."""
    if _has_lines_table(spark, path):
        return stream_table(spark, path, "dump_lines", files_per_batch).select(
            *_DUMP_KEY
        )
    return (
        build_stream_reader(spark, files_per_batch)
        .options(**_TEXT_OPTIONS)
        .text(path)
        .select("_metadata.file_path")
    )


def read_new_dumps(
    spark: SparkSession, path: str, arrivals_df: DataFrame, loaded_df: DataFrame | None
) -> DataFrame:
    """Read all lines of the dumps in a `stream_dump_arrivals` micro-batch, skipping dumps already in `loaded_df`.

    A dump is read in full when its first file is seen, even if its other files fall into later micro-batches.
    """
    dumps_df = materialize(arrivals_df.distinct(), spark=spark)
    if "file_path" in dumps_df.columns:
        dumps_df = _with_dump_key(dumps_df).withColumn(
            "folder", F.regexp_extract("file_path", _DUMP_FOLDER_PATTERN, 1)
        )
    new_df = (
        dumps_df
        if loaded_df is None
        else dumps_df.join(
            loaded_df.filter(build_key_range_filter(dumps_df, "source_id")),
            _DUMP_KEY,
            "left_anti",
        )
    )
    if "folder" not in new_df.columns:
        return (
            read_table(spark, path, "dump_lines")
            .filter(build_key_range_filter(new_df, "source_id"))
            .join(new_df, _DUMP_KEY, "left_semi")
        )
    # Safe to collect: there is at most one folder per file, and the driver already holds the batch's file list.
    folders = [
        unquote(folder) for (folder,) in new_df.select("folder").distinct().collect()
    ]
    if "" in folders:
        raise ValueError(
            f"dumps must land in {path} under source_id=<number>/dump_date=<day>/"
        )
    return (
        _read_text(spark, folders)
        if folders
        else spark.createDataFrame([], SCHEMAS["dump_lines"]).limit(0)
    )


def dump_folder(root: str, source_id: int, dump_date: date) -> str:
    """Return the partition path for a dump's files."""
    return f"{root}/source_id={source_id}/dump_date={dump_date}"


def write_dump(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], folder: str
) -> None:
    """Write tables as INSERT statements under `<folder>/table=<name>/`. The folder must not exist yet.

    Each task writes complete statements, so files can be loaded independently and no shuffle is needed. An empty table
    is written as a header-only statement, so that loading the dump truncates it.
    """
    statement_dfs = (
        _build_insert_statements(tables[spec.name], spec).withColumn(
            "table", F.lit(spec.name)
        )
        for spec in specs
    )
    union_all(statement_dfs).write.partitionBy("table").text(folder)


def _build_insert_statements(df: DataFrame, spec: TableSpec) -> DataFrame:
    header = format_insert_header(spec) + "\n"
    if df.isEmpty():
        return df.sparkSession.range(1).select(F.lit(header + ";").alias("value"))

    def format_statements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = [*range(0, batch.num_rows, _TUPLES_PER_STATEMENT), batch.num_rows]
            tuples = pa.ListArray.from_arrays(
                offsets, batch.column(0).cast(pa.string())
            )
            statements = pc.binary_join_element_wise(
                header, pc.binary_join(tuples, ",\n"), ";", ""
            )
            yield pa.record_batch([statements], ["value"])

    return df.select(format_tuple(spec)).mapInArrow(format_statements, "value string")


def _has_lines_table(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/dump_lines.parquet")


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files as lines with `source_id`, `dump_date` and `line_no`.

    Spark reads large files in splits. Each line number is the line's position within its split plus the line count
    of all preceding splits, so no task has to read a whole file.
    """
    text_df = spark.read.options(**_TEXT_OPTIONS).text(paths)
    raw_lines_df = text_df.select(
        F.col("value").cast("binary").alias("line_bytes"),
        *(f"_metadata.{name}" for name in _SPLIT_KEY),
    )
    # Scan only once: split boundaries depend on the cluster size, which can change between scans.
    lines_df = materialize(
        raw_lines_df.withColumn("scan_id", F.monotonically_increasing_id())
    )
    dump_window = Window.partitionBy(*_DUMP_KEY).orderBy(*_SPLIT_KEY)
    split_stats_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n_lines"), F.max("scan_id").alias("last_scan_id")
    )
    is_ambiguous = ~F.col("file_path").rlike(_DUMP_FOLDER_PATTERN) & (
        F.col("file_path") != F.first("file_path").over(dump_window)
    )
    # Materialize so the planner has size statistics and can broadcast the splits instead of shuffling the lines.
    splits_df, ambiguous_path = materialize_with_metric(
        _with_dump_key(split_stats_df)
        .withColumn("shift", F.sum("n_lines").over(dump_window) - F.col("last_scan_id"))
        .withColumn("stray", F.when(is_ambiguous, F.col("file_path"))),
        F.min("stray"),
    )
    if ambiguous_path:
        raise ValueError(
            f"{ambiguous_path} is one of several files outside source_id=<number>/dump_date=<day>/ folders"
        )
    line_no = F.col("scan_id") + F.col("shift")
    return lines_df.join(splits_df, _SPLIT_KEY).select(
        "source_id", "dump_date", line_no.alias("line_no"), "line_bytes"
    )


def _with_dump_key(df: DataFrame) -> DataFrame:
    source_id = _extract_partition_value("source_id", "0")
    dump_date = _extract_partition_value("dump_date", "1970-01-01")
    return df.withColumns(
        {"source_id": source_id.cast("bigint"), "dump_date": dump_date.cast("date")}
    )


def _extract_partition_value(col_name: str, default: str) -> Column:
    value = F.regexp_extract("file_path", f".*/{col_name}=([^/]+)/", 1)
    return F.when(value != "", value).otherwise(default)
