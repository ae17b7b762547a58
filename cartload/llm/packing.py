"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed that length.

Tokens are materialized once, and only piece metadata is shuffled. Pieces are hash-partitioned into groups that are each
representative of the corpus, and `bin_completion` packs each group independently. Compared with a global search, this
costs about one partially filled sequence per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.llm import bin_completion
from cartload.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from cartload.llm.corpus import doc_id, sanitize_text
from cartload.llm.tokenizer import ID_BYTES, Tokenizer, serialize_token_ids
from cartload.session import get_shuffle_partitions
from cartload.sources.scratch import materialize_with_metric

PIECES_PER_GROUP = 32_768

_SEQUENCE_ID_BITS = 36


@dataclass(frozen=True)
class PackingResult:
    """Sequence assignments and token ids for the packed pieces.

    `layout` has `doc_id`, `piece` (zero-based), `start` within the document, `length`, `ids_crc32`, `sequence_id` and
    `offset` within the sequence. `pieces` has the token `ids` as little-endian uint32. The join key is `piece_id`.
    """

    layout: DataFrame
    pieces: DataFrame

    def sequences(self) -> DataFrame:
        """Return each `sequence_id` with its unpadded `ids`, and piece `doc_ids` and `offsets` for attention masks."""
        layout_with_tokens = self.layout.join(
            self.pieces.select("piece_id", "ids"), "piece_id"
        )
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        return (
            layout_with_tokens.groupBy("sequence_id")
            .agg(parts)
            .selectExpr(
                "sequence_id",
                "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
                "parts.doc_id AS doc_ids",
                "parts.offset AS offsets",
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> PackingResult:
    """Pack each row's token ids, followed by `end_id`, into sequences of at most `sequence_length` tokens.

    Longer documents are split into full-length pieces and a remainder. Null or empty text produces one piece containing
    only `end_id`. Duplicate rows and rows with a null id are packed like any other. Equal-length pieces are assigned in
    `doc_id` order, so the layout is independent of the input partitioning.
    """
    split_docs = map_batches(
        docs.select(doc_id(), sanitize_text()),
        lambda batches: _tokenize_and_split(
            batches, tokenizer, end_id, sequence_length
        ),
        "doc_id long, piece int, start long, ids binary",
    )
    pieces, n_pieces = materialize_with_metric(
        split_docs.withColumn("piece_id", F.monotonically_increasing_id()), F.count("*")
    )
    n_groups = max(1, -(-n_pieces // pieces_per_group))
    with_metadata = pieces.withColumns(
        {"length": F.expr(f"length(ids) DIV {ID_BYTES}"), "ids_crc32": F.crc32("ids")}
    )
    bucketed = with_metadata.drop("ids").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), n_groups)
    )

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for rows in _iter_bounded_tables(2 * pieces_per_group, batches):
            assigned, n_new_sequences = _assign_sequences(
                rows,
                sequence_length,
                (rows["group"][0].as_py() << _SEQUENCE_ID_BITS) + n_sequences,
            )
            n_sequences += n_new_sequences
            yield from assigned.to_batches()

    # Runtime is dominated by the bin-packing search, not data size, so these partitions must not be coalesced.
    groups = bucketed.repartition(
        get_shuffle_partitions(docs.sparkSession), "group"
    ).groupBy("group")
    layout = groups.applyInArrow(
        pack_group, f"{bucketed.schema.toDDL()}, sequence_id long, offset long"
    )
    return PackingResult(layout.drop("group"), pieces)


def _tokenize_and_split(
    batches: Batches, tokenizer: Tokenizer, end_id: int, sequence_length: int
) -> Batches:
    for docs in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        token_ids, offsets = tokenizer.encode_stream(docs["text"], end_id)
        n_pieces = -(-np.diff(offsets) // sequence_length)
        doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = piece_indices * sequence_length
        serialized_ids = serialize_token_ids(
            token_ids, np.append(offsets[doc_indices] + starts, len(token_ids))
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "ids": serialized_ids,
            }
        )


def _iter_bounded_tables(max_rows: int, batches: Batches) -> Iterator[pa.Table]:
    """Yield a group as tables of at most `max_rows` rows. Only hash skew from identical rows produces more than one."""
    buffer = pa.Table.from_batches([next(batches)])
    for batch in chain(batches, [None]):
        while len(buffer) > max_rows:
            yield buffer[:max_rows]
            buffer = buffer[max_rows:]
        if batch is not None:
            buffer = pa.Table.from_batches([*buffer.to_batches(), batch])
    yield buffer


def _assign_sequences(
    pieces: pa.Table, sequence_length: int, first_sequence_id: int
) -> tuple[pa.Table, int]:
    """Return the pieces with `sequence_id` and `offset` columns added, and the number of sequences."""
    pieces = pieces.sort_by(
        [
            (name, "ascending")
            for name in ("length", "doc_id", "piece", "ids_crc32", "piece_id")
        ]
    )
    bins = bin_completion.pack_bins(pieces["length"].to_pylist(), sequence_length)
    pieces_per_bin = np.array(list(map(len, bins)))
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_indices = np.repeat(np.arange(len(bins)), pieces_per_bin)
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(pieces_per_bin)[bin_indices]]
    length_order = np.argsort(lengths, kind="stable")
    assigned = pieces.append_column(
        "sequence_id", [first_sequence_id + bin_indices[length_order]]
    )
    return assigned.append_column("offset", [offsets[length_order]]), len(bins)
