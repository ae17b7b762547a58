"""Tests for exact and near-duplicate detection, checked against SQL and brute-force pairwise comparison."""

import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartload.crosscheck import get_crosscheck_sql
from cartload.llm import queries
from cartload.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cartload.llm.near_dedup import drop_near_duplicates
from cartload.llm.pigeonring import build_ring_chains, find_spanning_edges
from tests.llm.corpora import make_corpus_df, generate_text, read_texts
from tests.support import get_final_plan, sort_rows, to_sorted_rows, settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return [(fingerprints[a], fingerprints[b]) for a, b in pairs if a < b]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def test_exact_duplicates_match_reference_sql(spark, any_corpus):
    path = Path(any_corpus) / "documents.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view("documents")
        expected = pa.table(connection.sql(get_crosscheck_sql("exact_copies")))
    assert to_sorted_rows(queries.exact_copies(spark, any_corpus)) == to_sorted_rows(
        expected
    )


@pytest.mark.parametrize("digests_collide", [False, True])
def test_groups_duplicates_by_content_across_partitions_and_batches(
    spark, monkeypatch, digests_collide
):
    if digests_collide:
        monkeypatch.setattr(
            F, "sha2", lambda content, bits: F.hex(F.substring(content, 1, 1))
        )
    rows = [(n, "x" * 50 + "abc"[min(n % 7, 2)]) for n in range(300)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = to_sorted_rows(
            find_exact_duplicates(make_corpus_df(spark, rows)).drop("text_sha256")
        )
    assert actual == sort_rows(
        (n, min(n % 7, 2), [43, 43, 214][min(n % 7, 2)], n < 3) for n in range(300)
    )


def test_near_duplicates_match_brute_force(spark, any_corpus):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in read_texts(any_corpus)
    ]
    distinct = list({fingerprint for _, fingerprint in rows})
    components = reference_components(distinct, find_close_pairs(distinct, 2))

    def get_canonical_id(fingerprint):
        return min(
            (
                n
                for n, other in rows
                if components[other] == components[fingerprint] and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_canonical_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert to_sorted_rows(queries.near_copies(spark, any_corpus)) == sort_rows(expected)


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 16), (1, 16), (2, 32), (2, 1_024), (3, 1_024)]
)
def test_spanning_edges_preserve_components_with_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(34) << 30 for _ in range(500)]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    distinct = list(set(fingerprints))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(distinct, np.uint64).view(np.int64)})
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in find_spanning_edges(
                fingerprints_df, max_distance, bucket_size
            ).collect()
        ]
    assert reference_components(distinct, edges) == reference_components(
        distinct, find_close_pairs(distinct, max_distance)
    )


def test_longer_chains_prune_false_positives_from_segment_matches():
    (chain, *_), third_segment_bits = build_ring_chains(2**64 - 1, 2), 0b11 << 30
    assert [(third_segment_bits & mask).bit_count() for mask in chain.masks] == [
        0,
        0,
        2,
        2,
        2,
    ]
    assert chain.masks[-1] == 2**64 - 1


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_keeps_one_complete_row_per_group(spark, drop):
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    expected = [(2, a, "de"), (2, b, None), (None, c, None), (8, None, None)]
    docs_df = make_corpus_df(
        spark, [(2, a, "de"), (3, a), (None, a), (None, c), (9, ""), *expected]
    )
    deduplicated_df = drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:3] for row in to_sorted_rows(deduplicated_df)] == sort_rows(expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key_shuffles = re.findall(
            r"Exchange hashpartitioning\((?:cast\()?doc_key",
            get_final_plan(deduplicated_df.select("*")),
        )
    assert (
        len(key_shuffles) == 2
    ), "the documents and the chosen keys are each shuffled once"
