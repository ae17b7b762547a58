"""Write streaming micro-batches to lake tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.sources.lake import Lake, LakeTable, cluster_for_write
from cartload.sources.scratch import materialize, releasing

# State without a watermark outgrows the heap, so use RocksDB unless the session is configured otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent write methods.

    Spark replays an interrupted batch. Each write commits the batch ID with its rows, so a replay skips tables that
    have already committed the batch and writes only to the rest.
    """

    stream: str
    number: int
    rows: DataFrame

    def append(
        self, table: LakeTable, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table."""
        if self._is_new_to(table):
            table.append(
                cluster_for_write(df, table.partition_by, sort_by), self._marks
            )

    def upsert(
        self, table: LakeTable, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, and delete any other rows whose keys are in `deleted`."""
        if self._is_new_to(table):
            table.upsert(df, self._marks, deleted)

    def fold_in(
        self,
        table: LakeTable,
        df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite a small summary table with the aggregate of its existing rows and `df`."""
        if self._is_new_to(table):
            table.replace(
                aggregate_fn(df.unionByName(table.read()) if table.exists() else df),
                self._marks,
            )

    def add_to_totals(
        self, table: LakeTable, deltas: DataFrame, group_columns: Sequence[str]
    ) -> None:
        """Add signed deltas to the running totals, dropping groups whose totals are all 0."""
        measures = [name for name in deltas.columns if name not in group_columns]
        sums = [F.sum(name).alias(name) for name in measures]
        any_nonzero = " OR ".join(f"{name} != 0" for name in measures)
        self.fold_in(
            table,
            deltas,
            lambda df: df.groupBy(*group_columns).agg(*sums).filter(any_nonzero),
        )

    def _is_new_to(self, table: LakeTable) -> bool:
        last_batch_id = table.mark(self.stream)
        return last_batch_id is None or last_batch_id < self.number

    @property
    def _marks(self) -> dict[str, int]:
        return {self.stream: self.number}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, no matter how often or how late a row is redelivered.

    Streaming `dropDuplicates` shuffles every duplicate of a key to the same task. Each Arrow batch is deduplicated
    before the shuffle, so a producer that keeps resending one message cannot overload that task.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield record_batch.take(
                pc.index_in(pc.unique(record_batch[key]), record_batch[key])
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_available_batches(
    stream: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    stored: bool = True,
    output_mode: str = "append",
) -> None:
    """Call `write_batch` on each micro-batch of the data that has arrived since the last run.

    If `stored` is true, each batch is materialized first, so the streaming state is updated exactly once no matter how
    often the batch is read. Disable it only if `write_batch` ensures this itself. DataFrames materialized during a
    batch are released when it completes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the stream's session; the caller's session can handle skewed keys in downstream joins.
        with releasing():
            write_batch(
                MicroBatch(
                    name,
                    batch_id,
                    materialize(batch_df, spark=lake.spark) if stored else batch_df,
                )
            )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _STREAM_START_LOCK, _use_state_store_defaults(lake.spark):
        query = writer.option(
            "checkpointLocation", f"{lake.root}/_checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not query.lastProgress or not query.lastProgress["numInputRows"]:
        # Write an empty batch so that the output tables exist even if no data has ever arrived.
        write_batch(
            MicroBatch(name, -1, lake.spark.createDataFrame([], stream.schema).limit(0))
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, which is enough because a query copies the session config on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
