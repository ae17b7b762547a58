"""Read the retail tables and feeds from a directory, always with their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartload.retail import SCHEMAS, TABLE_NAMES
from cartload.sources import files
from cartload.sources.lake import Lake

Tables = Mapping[str, DataFrame]

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory), falling back to the lake table `<data_dir>/<name>`.

    The fallback lets one job's `output_dir` be the next job's `data_dir`.
    """
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    lake_df = Lake(spark, data_dir).read(name)
    if name in TABLE_NAMES and "source_id" in lake_df.columns:
        min_source_id, max_source_id = lake_df.agg(
            F.min("source_id"), F.max("source_id")
        ).first()
        if min_source_id != max_source_id:
            raise ValueError(
                f"{data_dir}/{name} mixes several source databases, whose keys are unrelated"
            )
    return lake_df.to(StructType.fromDDL(SCHEMAS[name]))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream of incoming Parquet files."""
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default Spark skips those a week older than the newest seen."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class SourceTables(Tables):
    """A lazy mapping from name to DataFrame for the eight declared tables in a directory.

    Only the tables that a job accesses need to exist. Missing `optional` tables are read as empty DataFrames.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._optional = optional
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        if name not in self._opened:
            try:
                self._opened[name] = read_table(self._spark, self._data_dir, name)
            except FileNotFoundError:
                if name not in self._optional:
                    raise
                _log.warning(
                    "%s has no table %s; the columns taken from it will be null",
                    self._data_dir,
                    name,
                )
                self._opened[name] = self._spark.createDataFrame(
                    [], SCHEMAS[name]
                ).limit(0)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)
