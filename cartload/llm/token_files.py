"""Write a corpus as binary token files that support random access during training, and read them back.

A store is a folder with `tokens/*.dac` and a Parquet `manifest`. A file is a sequence of segments, each made of 64-bit
little-endian words: a header, the document ids, the document end offsets, and the tokens encoded with
`addressable_codes`. The manifest records each segment's offset in its file and in the global token stream.

Every task attempt writes a uniquely named file, and only attempts that Spark commits are added to the manifest. Lost
executors and speculative tasks can therefore leave orphan files, but never change what a reader sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm import addressable_codes
from cartload.llm.addressable_codes import WORD_DTYPE, AddressableCodes
from cartload.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_by_bytes,
)
from cartload.llm.corpus import doc_id, sanitize_text
from cartload.llm.tokenizer import Tokenizer, serialize_token_ids
from cartload.operators.ordered import SLICE_COLUMN, Ordering
from cartload.session import get_shuffle_partitions
from cartload.sources import files
from cartload.sources.scratch import materialize

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_HEADER_WORDS = 4
_RANGE_KEY_CHARS = 64
_SEGMENT_SCHEMA = "file string, byte_offset long, n_bytes long, n_tokens long"


def write_token_store(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, folder: str
) -> TokenStore:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order. The folder must not exist.

    Duplicate rows are kept. A null or empty text produces only `end_id`. Ties on `doc_id` are broken by text, and null
    ids sort last. An empty corpus produces no token files. The folder must be accessible to PyArrow on the executors.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder = files.qualify_path(spark, folder)
    id_order = F.asc_nulls_last("doc_id")
    # Add a text prefix to the range key so that a skewed id, such as null, is spread over many partitions.
    sorted_docs = (
        docs.select(doc_id(), sanitize_text())
        .repartitionByRange(
            get_shuffle_partitions(spark),
            id_order,
            F.substring("text", 1, _RANGE_KEY_CHARS),
        )
        .sortWithinPartitions(id_order, "text")
    )
    write_partition = partial(
        _write_file, tokenizer=tokenizer, end_id=end_id, folder=folder
    )
    segments = map_batches(
        sorted_docs, write_partition, f"{SLICE_COLUMN} long, {_SEGMENT_SCHEMA}"
    )
    with_offsets = Ordering([], [SLICE_COLUMN, "byte_offset"]).running_sums(
        materialize(segments), stop=F.col("n_tokens")
    )
    manifest = with_offsets.withColumn("start", F.col("stop") - F.col("n_tokens")).drop(
        SLICE_COLUMN, "stop"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


class TokenStore:
    """Spark reader for an existing token store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.schema(f"{_SEGMENT_SCHEMA}, start long").parquet(
            f"{folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read each document's `doc_id`, `start` offset in the token stream, and `ids` as little-endian uint32."""
        folder = self.folder
        segments = self.manifest.repartition(
            get_shuffle_partitions(self.manifest.sparkSession), "start"
        )
        return map_batches(
            segments,
            lambda batches: _read_segments(batches, folder),
            "doc_id long, start long, ids binary",
        )


class TokenFile:
    """Memory-mapped reader for one local token file, for sampling training tokens without Spark."""

    def __init__(self, path: str) -> None:
        words = np.memmap(path, WORD_DTYPE, mode="r")
        self.segments = []
        while len(words):
            self.segments.append(Segment(words))
            words = words[self.segments[-1].n_words :]
        self._starts = lengths_to_offsets(
            np.array([len(segment.tokens) for segment in self.segments])
        )

    def __len__(self) -> int:
        return int(self._starts[-1])

    def take(self, positions: Sequence[int]) -> np.ndarray:
        """Return the token ids at the given positions, relative to the file's first token."""
        indices = np.asarray(positions, np.int64)
        segment_ids = np.searchsorted(self._starts[1:-1], indices, side="right")
        ids = np.empty(len(indices), np.uint32)
        for i in np.unique(segment_ids):
            ids[segment_ids == i] = self.segments[i].tokens.take(
                indices[segment_ids == i] - self._starts[i]
            )
        return ids


class Segment:
    """Complete documents parsed from the start of `words`. The header counts words, documents and non-null doc ids."""

    def __init__(self, words: np.ndarray) -> None:
        magic, self.n_words, n_docs, n_doc_ids = words[:_HEADER_WORDS].tolist()
        if magic != _MAGIC or self.n_words > len(words):
            raise ValueError("not a token file, or one that was cut short")
        doc_ids, ends, codes = np.split(
            words[_HEADER_WORDS : self.n_words], [n_doc_ids, n_doc_ids + n_docs]
        )
        self._named = doc_ids.view("<i8")
        self.ends = ends.view("<i8")
        self.tokens = AddressableCodes(codes)

    @property
    def doc_ids(self) -> pa.Array:
        """The id of each document."""
        return pa.concat_arrays(
            [
                pa.array(self._named),
                pa.nulls(len(self.ends) - len(self._named), pa.int64()),
            ]
        )

    @staticmethod
    def encode(doc_ids: pa.Array, ends: np.ndarray, token_ids: np.ndarray) -> bytes:
        """Serialize a segment to bytes. Documents with a null id must come last."""
        non_null_ids = doc_ids.drop_null().to_numpy()
        body = [
            non_null_ids.astype(WORD_DTYPE),
            ends.astype(WORD_DTYPE),
            addressable_codes.encode(token_ids),
        ]
        header = np.array(
            [_MAGIC, _HEADER_WORDS + sum(map(len, body)), len(ends), len(non_null_ids)],
            WORD_DTYPE,
        )
        return np.concatenate([header, *body]).tobytes()


def _write_file(
    batches: Batches, tokenizer: Tokenizer, end_id: int, folder: str
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    fs, path = _resolve_token_folder(folder)
    fs.create_dir(path)
    manifest_entries = []
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for docs in (
            batch[part]
            for batch in chain([first_batch], batches)
            for part in slice_by_bytes(batch["text"])
        ):
            ids, offsets = tokenizer.encode_stream(docs["text"], end_id)
            content = Segment.encode(docs["doc_id"], offsets[1:], ids)
            entry = {
                "file": file_name,
                "byte_offset": file.tell(),
                "n_bytes": len(content),
                "n_tokens": len(ids),
            }
            manifest_entries.append({SLICE_COLUMN: partition_id} | entry)
            file.write(content)
    yield pa.RecordBatch.from_pylist(manifest_entries)


def _read_segments(batches: Batches, folder: str) -> Batches:
    fs, path = _resolve_token_folder(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            segment = Segment(
                np.frombuffer(
                    file.read_at(entry["n_bytes"], entry["byte_offset"]), WORD_DTYPE
                )
            )
        offsets = np.concatenate([[0], segment.ends])
        ids = serialize_token_ids(segment.tokens.read(0, len(segment.tokens)), offsets)
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "ids": ids,
            }
        )


def _resolve_token_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = quote(f"{folder}/tokens", safe=":/@").replace("s3a://", "s3://", 1)
    return pyarrow.fs.FileSystem.from_uri(uri)
