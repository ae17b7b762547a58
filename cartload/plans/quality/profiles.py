"""Profile the source tables: column statistics, hot keys and foreign key candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartload.operators import profiling
from cartload.operators.frames import union_all
from cartload.retail import ORDER_DETAILS, ORDER_HEADERS, PAYMENTS, TABLES
from cartload.sources.tables import SourceTables

_JOIN_KEYS_OF_LARGE_TABLES = (
    (ORDER_DETAILS, "product_code"),
    (ORDER_HEADERS, "customer_number"),
    (PAYMENTS, "customer_number"),
)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, exact distinct count, minimum and maximum of every column."""
    return profiling.compute_exact_profile(SourceTables(spark, data_dir), TABLES)


def profile_tables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large tables in one scan, with approximate distinct counts and medians."""
    return profiling.compute_approximate_profile(SourceTables(spark, data_dir), TABLES)


def column_top_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent values of every varchar column, with the number of spelling variants of each."""
    return profiling.get_top_values(SourceTables(spark, data_dir), TABLES, top)


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, min_containment: float = 0.5
) -> DataFrame:
    """Infer foreign key candidates from the data: columns whose values are mostly contained in a table's key."""
    return profiling.find_foreign_key_candidates(
        SourceTables(spark, data_dir), TABLES, min_containment
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find product and customer keys that account for at least `share` of a large table, without counting all keys."""
    tables = SourceTables(spark, data_dir)
    return union_all(
        profiling.find_heavy_hitters(
            tables[spec.name], spec.column(name), share
        ).selectExpr(f"{spec.name!r} AS table_name", f"{name!r} AS column_name", "*")
        for spec, name in _JOIN_KEYS_OF_LARGE_TABLES
    )
