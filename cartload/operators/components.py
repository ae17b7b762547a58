"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, long
chains converge in a roughly logarithmic number of iterations, and no step collects a component or a neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.frames import join_summary
from cartload.sources.scratch import checkpoint_iteration, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges between integer nodes `a` and `b`.

    A component's ID is its smallest node. That node and any isolated nodes are omitted from the result.
    """
    canonical_edges = (
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .filter("high > low")
        .distinct()
    )
    # A step only merges edges or lowers their endpoints, so an unchanged count and endpoint sum imply convergence.
    convergence_metric = F.struct(
        F.count("*"), F.sum(F.col("high").cast("decimal(20,0)") + F.col("low"))
    )
    star_edges, current_metric = materialize_with_metric(
        canonical_edges, convergence_metric
    )
    previous_metric = None
    while current_metric != previous_metric:
        previous_metric = current_metric
        star_edges, current_metric = checkpoint_iteration(
            star_edges, _small_star(_large_star(star_edges)), convergence_metric
        )
    return star_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_summary(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = join_summary(edges, min_neighbours, ["high"], "inner")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
