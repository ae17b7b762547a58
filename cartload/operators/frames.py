"""DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(spark: SparkSession, rows: Iterable[dict[str, Any]]) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as one per declared column."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that any other DataFrame can use."""
    return df.agg(agg_expr).scalar()


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a summary grouped by the join keys, keeping the join eligible for skew optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. Rebalancing the summary satisfies the first condition. Null-safe equality
    satisfies the second, and also lets null keys match their group.
    """
    aliases = {name: f"summary_{name}" for name in join_keys}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(aliases).hint("rebalance"), join_condition, how
    ).drop(*aliases.values())


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_cols`. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")
