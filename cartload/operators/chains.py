"""Traverse hierarchies in which every `node` has at most one `parent`, allowing any depth, missing parents and cycles.

All traversals use pointer doubling. Each node points to an ancestor, `next`, and each iteration replaces that pointer
with the ancestor's own. A chain of depth d therefore takes about log2(d) joins, with at most one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.frames import join_summary
from cartload.sources.scratch import checkpoint_iteration, materialize_with_metric


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return each node's `status`, topmost ancestor (`top`), `depth` and `path`.

    The status is 'rooted' if the top node has no parent and 'broken' if its parent does not exist. A chain that reaches
    a cycle has status 'loop' and a null top, depth and path.
    """
    status = (
        F.when(F.col("parent").isNull(), "rooted").otherwise("broken").alias("status")
    )
    initial = _with_next_pointer(edges).select(
        "node",
        "next",
        status,
        F.col("node").alias("top"),
        F.lit(0).alias("depth"),
        F.expr("string(node) AS path"),
    )
    state, n_unresolved = materialize_with_metric(initial, F.count("next"))
    prev_n_unresolved = None
    # Each iteration resolves at least one node of every unresolved acyclic chain. No progress means only cycles remain.
    while n_unresolved not in (0, prev_n_unresolved):
        prev_n_unresolved = n_unresolved
        updated = _jump_pointers(
            state,
            status=F.col("ahead.status"),
            top=F.col("ahead.top"),
            depth=F.expr("depth + 1 + ahead.depth"),
            path=F.concat_ws("/", "ahead.path", "path"),
        )
        state, n_unresolved = checkpoint_iteration(state, updated, F.count("next"))
    is_resolved = F.col("next").isNull()
    details = (
        F.when(is_resolved, F.col(name)).alias(name)
        for name in ("top", "depth", "path")
    )
    return state.select(
        "node",
        F.when(is_resolved, F.col("status")).otherwise("loop").alias("status"),
        *details,
    )


def propagate_levels_down(edges: DataFrame) -> DataFrame:
    """Cap each node's `level` at its parent's plus one, propagating to all descendants. Null is treated as infinity."""
    state, n_changed = materialize_with_metric(
        _with_next_pointer(edges).withColumn("changed", F.lit(False)), F.count("level")
    )
    distance = 1
    while n_changed:
        level = F.least("level", F.col("ahead.level") + distance)
        changed = ~level.eqNullSafe(F.col("level"))
        updated = _jump_pointers(
            state.withColumn("changed", F.lit(False)), level=level, changed=changed
        )
        state, n_changed = checkpoint_iteration(state, updated, F.count_if("changed"))
        distance *= 2
    return state.select("node", "level")


def propagate_marks_up(edges: DataFrame) -> DataFrame:
    """Return the `marked` nodes and all their ancestors."""
    state, n_marked = materialize_with_metric(
        _with_next_pointer(edges), F.count_if("marked")
    )
    prev_n_marked = 0
    while n_marked != prev_n_marked:
        prev_n_marked = n_marked
        ancestors = (
            state.filter("marked")
            .selectExpr("next AS node", "true AS reached")
            .distinct()
        )
        updated = (
            _jump_pointers(state)
            .join(ancestors, "node", "left")
            .withColumn("marked", F.coalesce("reached", "marked"))
        )
        state, n_marked = checkpoint_iteration(
            state, updated.drop("reached"), F.count_if("marked")
        )
    return state.filter("marked").select("node")


def compute_subtree_totals(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each node and all its descendants, counting each node once.

    Cycle edges are removed so that each cycle member becomes a root. The members then share the total of their trees.
    """
    initial = _with_next_pointer(edges).join(
        _find_cycle_nodes(edges.select("node", "parent")), "node", "left"
    )
    initial = initial.withColumn("next", F.when(F.col("loop").isNull(), F.col("next")))
    state, n_unresolved = materialize_with_metric(initial, F.count("next"))
    sums = F.struct(*(F.sum(name).alias(name) for name in measures)).alias("sums")
    # Invariant: a node holds the sum of nodes fewer than d levels below it and points d levels up. Each pass doubles d.
    while n_unresolved:
        partial_sums = state.groupBy(F.col("next").alias("node")).agg(sums)
        new_totals = {
            name: F.col(name) + F.coalesce(F.col("sums")[name], F.lit(0))
            for name in measures
        }
        updated = (
            _jump_pointers(state)
            .join(partial_sums, "node", "left")
            .withColumns(new_totals)
        )
        state, n_unresolved = checkpoint_iteration(
            state, updated.drop("sums"), F.count("next")
        )
    with_cycle_totals = join_summary(
        state, state.filter("loop IS NOT NULL").groupBy("loop").agg(sums), ["loop"]
    )
    return with_cycle_totals.select(
        "node",
        *(F.coalesce(F.col("sums")[name], name).alias(name) for name in measures),
    )


def _find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that belong to a cycle, with the cycle's smallest node id as `loop`.

    Each iteration prunes nodes with no incoming pointer. Once none are pruned, all remaining nodes belong to cycles.
    """
    initial = edges.selectExpr("node", "parent AS next", "node AS loop")
    progress = F.struct(
        F.count("*").alias("n_nodes"), F.sum(F.col("loop").cast("decimal(20,0)"))
    )
    state, metrics = materialize_with_metric(initial, progress)
    prev_metrics = None
    while metrics.n_nodes and metrics != prev_metrics:
        prev_metrics = metrics
        updated = _jump_pointers(state, loop=F.least("loop", "ahead.loop")).filter(
            "next IS NOT NULL"
        )
        state, metrics = checkpoint_iteration(
            state,
            updated.join(state.selectExpr("next AS node"), "node", "left_semi"),
            progress,
        )
    return state.select("node", "loop")


def _with_next_pointer(edges: DataFrame) -> DataFrame:
    """Add a `next` column holding the parent if that node exists, otherwise null."""
    return edges.join(
        edges.selectExpr("node AS parent", "node AS next"), "parent", "left"
    )


def _jump_pointers(state: DataFrame, **updates: Column) -> DataFrame:
    """Run one pointer-doubling step. Columns in `updates` can read the old `next` node's row as the struct `ahead`."""
    ancestors = state.select(
        F.col("node").alias("next"), F.struct(*state.columns).alias("ahead")
    )
    advanced = state.join(ancestors, "next").withColumns(
        {"next": F.col("ahead.next"), **updates}
    )
    return advanced.drop("ahead").unionByName(state.filter("next IS NULL"))
