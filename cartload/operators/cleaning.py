"""Repair invalid UTF-8 and add normalized keys that match the source's text comparison rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.text import decode_utf8, fold, label
from cartload.operators.frames import join_summary


def repair_utf8(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode binary or string columns to valid UTF-8, flagging rows that had invalid bytes as `repaired`."""
    has_invalid_utf8 = reduce(
        or_,
        (
            F.is_valid_utf8(F.col(name).cast("string")).eqNullSafe(False)
            for name in columns
        ),
    )
    return df.withColumn("repaired", has_invalid_utf8).withColumns(
        {name: decode_utf8(name) for name in columns}
    )


def build_key_labels(
    df: DataFrame, column: str, key_col: str, label_col: str
) -> DataFrame:
    """Build a lookup from each normalized value of a column (`key_col`) to its display label (`label_col`)."""
    distinct_df = df.select(column).distinct()
    return distinct_df.groupBy(fold(column).alias(key_col)).agg(
        label(column).alias(label_col)
    )


def with_keys_and_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a grouping and join key, `<name>_key`, and a display label, `<name>_label`, for each given text column."""
    keyed_df = df.withColumns({f"{name}_key": fold(name) for name in columns})
    for name in columns:
        keyed_df = join_summary(
            keyed_df,
            build_key_labels(df, name, f"{name}_key", f"{name}_label"),
            [f"{name}_key"],
        )
    return keyed_df
