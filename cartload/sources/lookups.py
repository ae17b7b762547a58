"""Data skipping helpers for looking up a small set of keys in a large table.

Parquet stores min/max statistics for each file and page. When a table is sorted by an integer key, filtering on a few
key ranges lets the scan skip most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keep files small, because updating a single key rewrites the whole file that contains it.
ROWS_PER_FILE = 250_000

_MAX_RANGES = 128
# Keys that differ only in this many low bits share a range. The last width yields at most `_MAX_RANGES` ranges.
_RANGE_BITS = (8, 16, 24, 36, 57)
_BITMAP_WORDS = 1 << 20


def sort_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort by key, so that output files have non-overlapping key ranges."""
    return df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)


def build_key_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a pushdown predicate matching every integer `key_col` value in `keys_df`. False positives are possible."""
    for n_bits in _RANGE_BITS:
        ranges_df = keys_df.groupBy(
            F.shiftright(F.col(key_col).cast("long"), n_bits)
        ).agg(F.min(key_col), F.max(key_col))
        ranges = ranges_df.orderBy(ranges_df.columns[1]).take(_MAX_RANGES + 1)
        if len(ranges) <= _MAX_RANGES:
            break
    predicates = [
        f"({key_col} >= {min_key} AND {key_col} <= {max_key})"
        for _, min_key, max_key in ranges
        if min_key is not None
    ]
    return F.expr(" OR ".join(predicates) or "false")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` on the integer column `key_col` and rows that definitely do not.

    A few scattered keys can make `build_key_range_filter` match an entire table. This function instead hashes the keys
    into a bounded-size bitmap and broadcasts it, so non-matching rows are ruled out without a shuffle.
    """
    key_expr = f"coalesce(bigint({key_col}), 0)"
    word_index = F.expr(f"pmod(xxhash64(shiftright({key_expr}, 6)), {_BITMAP_WORDS})")
    bit_mask = f"shiftleft(1L, int({key_expr} & 63))"
    bitmap_df = keys_df.groupBy(word_index.alias("key_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS key_bits")
    )
    joined_df = df.withColumn("key_word", word_index).join(
        F.broadcast(bitmap_df), "key_word", "left"
    )
    is_bit_set = F.expr(f"(coalesce(key_bits, 0) & {bit_mask}) != 0")
    return joined_df.filter(is_bit_set).drop(*bitmap_df.columns), joined_df.filter(
        ~is_bit_set
    ).drop(*bitmap_df.columns)


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Anti join `df` with `keys_df`. Scans the stored `df` twice, but shuffles only the rows that may match."""
    candidates_df, unmatched_df = split_by_keys(df, keys_df, key_cols[0])
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, list(key_cols), "left_anti")
    )
