"""Cluster near-duplicate documents as connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartload.llm.batches import map_texts
from cartload.llm.corpus import DOC_KEY, doc_key, keep_documents, sanitize_text
from cartload.llm.pigeonring import find_spanning_edges
from cartload.operators.components import connected_components
from cartload.operators.frames import join_summary
from cartload.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (see `simhash`) and `component_id` for every row, including duplicates.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum id in the connected
    component and is null only if all its ids are null. Texts with no words have fingerprint 0. Fingerprints are
    deduplicated before the search, so a large duplicate group costs no more than a single document.
    """
    members = _members(docs, shingle_words, max_distance)
    min_ids = members.groupBy("component").agg(
        F.min(f"{DOC_KEY}.doc_id").alias("component_id")
    )
    return join_summary(members, min_ids, ["component"]).select(
        f"{DOC_KEY}.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, the one with the minimum id, per `find_near_duplicates` component, preserving all columns."""
    members = _members(docs, shingle_words, max_distance)
    return keep_documents(
        docs, members.groupBy("component").agg(F.min(DOC_KEY).alias(DOC_KEY))
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null text: a long with the bits set in more than half of its XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts, and a text with
    fewer than `shingle_words` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(content, shingle_words)
            for content in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(text, compute_fingerprints, pa.int64())


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, fingerprint and `component` (the minimum fingerprint in its connected component)."""
    rows = materialize(
        docs.select(
            doc_key(), simhash(sanitize_text(), shingle_words).alias("fingerprint")
        )
    )
    edges = find_spanning_edges(
        materialize(rows.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return rows.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)
