"""Plain Parquet tables with atomic commits.

    fact_sales/order_year=2024/part-....parquet     current data files only
    _manifests/fact_sales/00000002.json             schema, progress markers and paths changed by that version
    _staging/fact_sales/...                         staged writes that have not been applied
    _superseded/fact_sales/...                      replaced files from earlier runs

Spark writes each change to the staging folder. Creating the manifest commits the change, which is then applied by
renaming files. If a job fails before the commit, the table is unchanged. If it fails after the commit, the remaining
renames are completed the next time the table is opened.

Replaced files are deleted only if the current run wrote them. Files from earlier runs are retained, and
`LakeTable.unused_folders` lists them for a retention policy. An application writing to a table needs exclusive access.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.operators.frames import union_all
from cartload.schema import quote_identifier
from cartload.sources import files
from cartload.sources.lookups import (
    ROWS_PER_FILE,
    sort_by_key,
    build_key_range_filter,
    split_by_keys,
    anti_join_keys,
)
from cartload.sources.scratch import materialize, releasing, new_scratch_path

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ProgressMarkers = Mapping[str, Any]
Audit = Callable[[DataFrame], None]

_UNPARTITIONED = ""
# Key sets up to this size are small enough for Spark to broadcast directly.
_SMALL_KEY_SET_THRESHOLD = 50_000
_PENDING, _DONE = ".pending.json", ".json"
_QUERY_LOCK = threading.Lock()
_COMMIT_LOCK = threading.RLock()
# IDs of the writes that left a table containing only files from the current run.
_own_writes: set[str] = set()
_log = logging.getLogger(__name__)


@dataclass
class Manifest:
    """Metadata for one table version. `marks` holds progress markers, such as a batch ID, committed with the data.

    `added` and `removed` list the files or folders changed by `write`, relative to the table path.
    """

    version: int = 0
    write: str = ""
    schema: dict[str, Any] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        """The table's Spark schema."""
        return StructType.fromJson(self.schema)


class LakeTable:
    """A table in the lake. `partition_by` and `key` apply to writes; readers get them from the manifest.

    A table with a `key` is unpartitioned and stored in small files sorted by that key, so small lookups and upserts
    avoid a full table scan. The first key column must be an integer, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.key = list(key)

    def manifest(self) -> Manifest:
        """Return the latest manifest, applying it first if pending. Version 0 means the table was never written."""
        folder = self._side_folder("manifests")
        with _COMMIT_LOCK:
            name = files.get_last_matching_path(self.spark, folder, "*.json")
            if name is None:
                return Manifest()
            manifest = Manifest(
                **json.loads(files.read_text(self.spark, f"{folder}/{name}"))
            )
            if name.endswith(_PENDING):
                self._carry_out(manifest)
            return manifest

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.manifest().version > 0

    def mark(self, name: str) -> Any:
        """Return the committed value of a progress marker, or None if it is not set."""
        return self.manifest().marks.get(name)

    def read(self) -> DataFrame:
        """Read the current version. The result can feed the table's next write, but must be re-read after it."""
        manifest = self.manifest()
        if not manifest.version:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._rows(self.path, manifest)

    def partitions(self) -> dict[str, str]:
        """Map each value of the first partition column, as a string, to its folder name."""
        self.manifest()
        return {
            unquote(name.partition("=")[2]): name
            for name in files.list_matching_paths(self.spark, self.path, "*=*")
        }

    def replace(
        self,
        rows: DataFrame,
        markers: ProgressMarkers | None = None,
        audit: Audit | None = None,
        files_by: str | None = None,
    ) -> LakeTable:
        """Overwrite the table's data and schema with `rows`, discarding existing progress markers.

        `audit` runs on the staged data before it is published. If it raises, the table is unchanged. Each value of
        the `files_by` column is written to separate files and recorded in the file names instead of the table.
        """
        current = self.manifest()
        manifest = self._stage(rows, Manifest(current.version), markers, files_by)
        if audit:
            audit(self._rows(self._staged(manifest), manifest))
        return self._commit(
            current,
            manifest,
            [_UNPARTITIONED],
            [_UNPARTITIONED] if current.version else [],
        )

    def append(
        self, rows: DataFrame, markers: ProgressMarkers | None = None
    ) -> LakeTable:
        """Append rows without rewriting existing files."""
        return self._swap(rows, [], markers)

    def upsert(
        self,
        rows: DataFrame,
        markers: ProgressMarkers | None = None,
        deleted: DataFrame | None = None,
    ) -> LakeTable:
        """Upsert `rows`, replacing all existing rows with the same keys, and delete existing rows matching `deleted`.

        Only files containing an affected key are rewritten, so cost scales with the change rather than the table size.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if not self.exists():
            return self.append(rows, markers)
        with releasing():
            rows = materialize(rows, spark=self.spark)
            keys_df = union_all(
                df.select(*self.key) for df in (rows, deleted) if df is not None
            )
            is_large_key_set = keys_df.count() > _SMALL_KEY_SET_THRESHOLD
            candidates_df = (
                self.read()
                .filter(build_key_range_filter(keys_df, self.key[0]))
                .select(*self.key, "_metadata.file_name")
            )
            if is_large_key_set:
                candidates_df, _ = split_by_keys(candidates_df, keys_df, self.key[0])
            (affected_files,) = (
                candidates_df.join(keys_df, self.key, "left_semi")
                .agg(F.collect_set("file_name"))
                .first()
            )
            if affected_files:
                existing_df = self.spark.read.schema(rows.schema).parquet(
                    *(f"{self.path}/{name}" for name in affected_files)
                )
                if is_large_key_set:
                    rows = rows.unionByName(
                        anti_join_keys(existing_df, keys_df, self.key)
                    )
                else:
                    rows = rows.unionByName(
                        existing_df.join(keys_df, self.key, "left_anti")
                    )
            return self._swap(rows, affected_files, markers)

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[int | date | str | None],
        markers: ProgressMarkers | None = None,
    ) -> LakeTable:
        """Overwrite partitions with `rows`, selecting them by the given `values` of the first partition column.

        A selected partition with no replacement rows is left empty.
        """
        target_values = {
            NULL_PARTITION if value is None else str(value) for value in values
        }
        return self._swap(
            rows,
            [
                name
                for value, name in self.partitions().items()
                if value in target_values
            ],
            markers,
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and incomplete writes. They are safe to delete once the table has no writer."""
        self.manifest()
        parent_folders = map(self._side_folder, ["staging", "superseded"])
        return [
            f"{parent}/{name}"
            for parent in parent_folders
            for name in files.list_matching_paths(self.spark, parent, "*")
        ]

    def publish(self, manifest: Manifest) -> None:
        """Commit a staged write and apply it to the table."""
        with _COMMIT_LOCK:
            if files.exists(self.spark, self._manifest_path(manifest, _DONE)):
                raise FileExistsError(f"version {manifest.version} of {self.path}")
            files.create_text_file(
                self.spark,
                self._manifest_path(manifest, _PENDING),
                json.dumps(asdict(manifest)),
            )
            self._carry_out(manifest)
        _log.info("published version %d of %s", manifest.version, self.path)

    def _swap(
        self, rows: DataFrame, removed: list[str], markers: ProgressMarkers | None
    ) -> LakeTable:
        current = self.manifest()
        manifest = self._stage(rows, current, markers)
        if not current.version:
            return self._commit(current, manifest, [_UNPARTITIONED], [])
        return self._commit(
            current,
            manifest,
            self._data_files(manifest, len(self.partition_by)),
            removed,
        )

    def _stage(
        self,
        rows: DataFrame,
        base: Manifest,
        markers: ProgressMarkers | None,
        files_by: str | None = None,
    ) -> Manifest:
        if not base.version and files.exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} exists, but is no table of the lake")
        schema = StructType(
            [column for column in rows.schema if column.name != files_by]
        ).toNullable()
        layout = schema.simpleString(), self.partition_by, self.key
        if base.schema and layout != (
            base.struct.simpleString(),
            base.partition_by,
            base.key,
        ):
            raise ValueError(
                f"the schema, partitions or key {layout} differ from those of {self.path}"
            )
        version = base.version + 1
        merged_markers = {**base.marks, **(markers or {})}
        write_id = f"{version:08d}-{uuid.uuid4().hex}"
        manifest = Manifest(
            version,
            write_id,
            schema.jsonValue(),
            self.partition_by,
            self.key,
            merged_markers,
        )

        staging_path = self._staged(manifest)
        partition_cols = self.partition_by + ([files_by] if files_by else [])
        writer = rows.write
        if self.key:
            writer = sort_by_key(rows, self.key).write.option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
        writer.partitionBy(*partition_cols).parquet(staging_path)
        if files_by:
            self._flatten_last_folders(
                staging_path, self._data_files(manifest, len(partition_cols))
            )
        return manifest

    def _flatten_last_folders(
        self, staging_path: str, relative_paths: Sequence[str]
    ) -> None:
        for *parents, leaf_folder, file_name in (
            path.split("/") for path in relative_paths
        ):
            new_name = file_name.replace(
                "part-", f"part-{leaf_folder.partition('=')[2]}-", 1
            )
            files.move(
                self.spark,
                "/".join([staging_path, *parents, leaf_folder, file_name]),
                "/".join([staging_path, *parents, new_name]),
            )
        for empty_folder in {path.rpartition("/")[0] for path in relative_paths}:
            files.remove(self.spark, f"{staging_path}/{empty_folder}")

    def _commit(
        self,
        current: Manifest,
        manifest: Manifest,
        added: list[str],
        removed: list[str],
    ) -> LakeTable:
        manifest.added, manifest.removed = added, removed
        self.publish(manifest)
        files.remove(self.spark, self._staged(manifest))
        if current.write in _own_writes:
            files.remove(self.spark, self._superseded(manifest))
        if current.write in _own_writes or added == [_UNPARTITIONED]:
            _own_writes.add(manifest.write)
        _own_writes.discard(current.write)
        return self

    def _carry_out(self, manifest: Manifest) -> None:
        """Apply a committed manifest. Renames whose target exists are skipped, so an interrupted call is safe to retry."""
        moves = [
            (self.path, self._superseded(manifest), name) for name in manifest.removed
        ]
        moves += [(self._staged(manifest), self.path, name) for name in manifest.added]
        for source, target, name in moves:
            if not files.exists(self.spark, f"{target}/{name}"):
                files.move(self.spark, f"{source}/{name}", f"{target}/{name}")
        files.move(
            self.spark,
            self._manifest_path(manifest, _PENDING),
            self._manifest_path(manifest, _DONE),
        )

    def _rows(self, folder: str, manifest: Manifest) -> DataFrame:
        return (
            self.spark.read.schema(manifest.struct).parquet(folder).to(manifest.struct)
        )

    def _data_files(self, manifest: Manifest, depth: int) -> list[str]:
        return files.list_matching_paths(
            self.spark, self._staged(manifest), "*=*/" * depth + "part-*"
        )

    def _manifest_path(self, manifest: Manifest, suffix: str) -> str:
        return f"{self._side_folder('manifests')}/{manifest.version:08d}{suffix}"

    def _staged(self, manifest: Manifest) -> str:
        return f"{self._side_folder('staging')}/{manifest.write}"

    def _superseded(self, manifest: Manifest) -> str:
        return f"{self._side_folder('superseded')}/{manifest.write}"

    def _side_folder(self, kind: str) -> str:
        root, _, name = self.path.rpartition("/")
        return f"{root}/_{kind}/{name}"


class Lake:
    """The tables under one root. Without a root, a new folder under `spark.checkpoint.dir` is used."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_scratch_path(spark, "lake"))

    def table(
        self, name: str, partition_by: Sequence[str] = (), key: Sequence[str] = ()
    ) -> LakeTable:
        """Return a handle to the named table, which may not exist yet."""
        return LakeTable(self.spark, f"{self.root}/{name}", partition_by, key)

    def table_names(self) -> list[str]:
        """List the tables that have at least one committed write."""
        names = files.list_matching_paths(self.spark, f"{self.root}/_manifests", "*")
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back.

        There is no shuffle, so each task writes one file per partition value it holds. This suits low-cardinality
        partition columns such as year. For many partitions, apply `cluster_for_write` first.
        """
        return self.table(name, partition_by).replace(rows).read()

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query with every table available by name, binding `parameters` to `:name` placeholders.

        Temporary views are session-scoped, so they are registered only while the query is being resolved.
        """
        with _QUERY_LOCK, ExitStack() as stack:
            for name in self.table_names():
                stack.enter_context(_temporary_view(self.read(name), name))
            return self.spark.sql(query, args=dict(parameters or {}))


def cluster_for_write(
    rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows for writing, so small partitions produce few files and large ones are split across tasks.

    Sorting within files enables data skipping on the `sort_by` columns without partitioning by them.
    """
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    return (
        rebalanced_df.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced_df
    )


@contextmanager
def _temporary_view(rows: DataFrame, name: str) -> Iterator[None]:
    """Register `rows` as a temporary view. On exit, drop it and restore any previous view with the same name."""
    spark = rows.sparkSession
    quoted_name = quote_identifier(name)
    view_exists = (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).isTemporary
    )
    previous_df = spark.table(quoted_name) if view_exists else None
    rows.createOrReplaceTempView(quoted_name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if previous_df is not None:
            previous_df.createTempView(quoted_name)
