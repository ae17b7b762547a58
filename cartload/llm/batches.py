"""Helpers for running vectorized code on size-bounded Arrow batches in Spark tasks and handling ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from cartload.executors import ship_library

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays scale with the input text size, so this limit bounds worker memory usage.
SLICE_BYTES = 8 << 20


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors and apply `transform` with `mapInArrow`, skipping empty batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: transform(batch for batch in batches if batch.num_rows), schema
    )


def map_texts(
    text: Column,
    transform: Callable[[pa.Array], pa.Array | Iterable],
    result_type: pa.DataType,
) -> Column:
    """Apply an Arrow UDF to non-null texts. `transform` receives a slice and must return one value per text."""
    ship_library(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(transform(texts[text_slice]), result_type)
            for text_slice in slice_by_bytes(texts)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result_type))(text)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split non-null texts into contiguous slices of at most `target_bytes`, not counting each slice's last text."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array (see `lengths_to_offsets`)."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
