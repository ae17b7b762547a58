"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartload.session import is_single_process
from cartload.sources import files

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_to_release: ContextVar[list[DataFrame]] = ContextVar("to_release")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/cartload/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to the checkpoint directory and read it back, in another session if `spark` is given.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic values, and gives
    the planner accurate size statistics before it chooses a join strategy. The files are kept until they are
    released or the application exits.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    files.remove_at_exit(spark, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _to_release.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `df` and compute an aggregate metric in the same pass, e.g. for a loop's convergence check."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def checkpoint_iteration(
    previous_df: DataFrame, next_df: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint one iteration: call `materialize_with_metric` on `next_df`, then release `previous_df`."""
    result = materialize_with_metric(next_df, metric)
    release(previous_df)
    return result


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read again. No-op for other DataFrames."""
    if path := _materialized_paths.pop(df, None):
        files.remove(df.sparkSession, path)


@contextmanager
def releasing() -> Iterator[None]:
    """Release all DataFrames materialized inside the block on exit."""
    token = _to_release.set([])
    try:
        yield
    finally:
        materialized_dfs = _to_release.get()
        _to_release.reset(token)
        for df in materialized_dfs:
            release(df)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartload-"))
    return spark.sparkContext.getCheckpointDir()
