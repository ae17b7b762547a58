"""Find exact duplicates by sorting the corpus by content and comparing adjacent rows.

Normalized texts are range-partitioned on sampled boundaries, and Spark's external sort makes equal texts adjacent in
each partition. The partition key is the text's prefix, digest and id. This keeps boundaries small regardless of text
length and lets a very large duplicate group span many partitions. Digests are used only for ordering: equality is
always checked byte for byte, both within and across partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.batches import Batches, map_batches
from cartload.llm.corpus import (
    DOC_KEY,
    doc_key,
    keep_documents,
    normalize_whitespace,
    sanitize_text,
)
from cartload.session import get_shuffle_partitions
from cartload.sources.scratch import materialize

_RANGE_KEY_BYTES = 32
_RUN_ID_BITS = 36


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id` (the group's minimum id), `group_size`, `kept` and `text_sha256` for every row.

    Texts are compared after collapsing ASCII whitespace; null is treated as empty. Exactly one row per group is kept,
    even if that row is itself duplicated. `keep_id` is null only if every id in the group is null.
    """
    sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return _group_duplicates(docs).select(
        f"{DOC_KEY}.doc_id", "keep_id", "group_size", "kept", sha256
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    return keep_documents(docs, _group_duplicates(docs).filter("kept"))


def _group_duplicates(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        doc_key(), normalize_whitespace(sanitize_text()).cast("binary").alias("content")
    ).withColumns(
        {
            "opening": F.substring("content", 1, _RANGE_KEY_BYTES),
            "digest": F.unhex(F.sha2("content", 256)),
        }
    )
    sorted_docs = (
        normalized.repartitionByRange(
            get_shuffle_partitions(docs.sparkSession), "opening", "digest", DOC_KEY
        )
        .sortWithinPartitions("opening", "digest", "content", DOC_KEY)
        .select(DOC_KEY, "digest", "content")
    )
    schema = f"{sorted_docs.select(DOC_KEY, 'digest').schema.toDDL()}, run long, opens_run boolean, content binary"
    with_run_ids = materialize(map_batches(sorted_docs, _assign_run_ids, schema))
    rows = with_run_ids.filter("content IS NULL")
    boundary_rows = with_run_ids.filter("content IS NOT NULL")

    # A duplicate group has at most one run per partition, so these windows stay small regardless of group size.
    merged_runs = boundary_rows.select(
        "run", F.min("run").over(Window.partitionBy("content")).alias("first_run")
    )
    group_window = Window.partitionBy("first_run")
    runs = (
        rows.groupBy("run")
        .agg(
            F.min(f"{DOC_KEY}.doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        .join(merged_runs, "run", "left")
        .withColumn("first_run", F.coalesce("first_run", "run"))
        .withColumns(
            {
                "keep_id": F.min("keep_id").over(group_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )
    )
    return rows.join(runs, "run").withColumn(
        "kept", F.expr("opens_run AND run = first_run")
    )


def _assign_run_ids(batches: Batches) -> Batches:
    """Assign an id to each run of equal content in a sorted partition, and yield every row with null content.

    Then re-emit, with its content, the first row of each run that may cross a partition boundary.
    """
    run_id, prev_content, first_digest, boundary_batches = (
        TaskContext.get().partitionId() << _RUN_ID_BITS,
        None,
        None,
        [],
    )
    for batch in batches:
        content = batch["content"]
        digests = batch["digest"]
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[content[0].as_py() != prev_content], content_changed]
        )
        run_ids = run_id + np.cumsum(is_run_start)
        run_id = run_ids[-1]
        prev_content = content[-1].as_py()
        first_digest = first_digest or digests[0].as_py()
        rows = pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY],
                "digest": digests,
                "run": run_ids,
                "opens_run": is_run_start,
            }
        )
        yield rows.append_column("content", pa.nulls(len(rows), content.type))

        boundary_digests = pa.array([first_digest, digests[-1].as_py()], digests.type)
        boundary_batches.append(rows.append_column("content", content))
        boundary_batches = [
            part.filter(
                pc.and_(part["opens_run"], pc.is_in(part["digest"], boundary_digests))
            )
            for part in boundary_batches
        ]
        boundary_batches = [part for part in boundary_batches if part.num_rows]
    yield from boundary_batches
