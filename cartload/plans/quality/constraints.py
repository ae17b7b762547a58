"""Validate staged rows and stored tables against declared constraints and business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import fold
from cartload.operators import constraints
from cartload.operators.cleaning import with_keys_and_labels
from cartload.operators.records import parse_staged_rows
from cartload.retail import TABLES
from cartload.session import get_shuffle_partitions
from cartload.sources.tables import SourceTables, read_table

_ORDERS_PER_TASK = 400_000


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL violations in the staged rows for each required column."""
    return constraints.count_null_violations(
        _read_staged_records(spark, data_dir), TABLES
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that are too long, out of range or unparseable for their declared type."""
    return constraints.count_domain_violations(
        _read_staged_records(spark, data_dir), TABLES
    )


def check_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged text with characters that the source's single-byte character set would silently replace."""
    return constraints.count_charset_violations(
        _read_staged_records(spark, data_dir), TABLES
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in staged rows, using the source's comparison rules: '007' = 7, 'A ' = 'a'."""
    return constraints.find_duplicate_keys(
        _read_staged_records(spark, data_dir), TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each declared foreign key. Foreign keys are not enforced on load."""
    return constraints.count_orphans(SourceTables(spark, data_dir), TABLES)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each customer's country and city to case- and padding-insensitive keys, with one label per key."""
    customers = read_table(spark, data_dir, "customers").select(
        "customer_number", "country", "city"
    )
    return with_keys_and_labels(customers, ["country", "city"]).select(
        "customer_number",
        "country",
        "country_key",
        "country_label",
        "city",
        "city_key",
        "city_label",
    )


def check_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema-valid orders that violate business rules, returning one row per order and violated rule."""
    tables = SourceTables(spark, data_dir)
    n_partitions = max(
        get_shuffle_partitions(spark),
        tables["order_headers"].count() // _ORDERS_PER_TASK,
    )
    # Track line numbers in a bitmask so that an order's lines are pre-aggregated to a single row before the shuffle.
    bitmask_sql = "bit_or(shiftleft(1L, coalesce(order_line_number & 63, 0)))"
    line_flags = (
        tables["orderdetails"]
        .groupBy("order_number", F.shiftright("order_line_number", 6))
        .agg(
            F.expr(f"count(*) > bit_count({bitmask_sql})").alias("repeated"),
            F.bool_or(F.expr("quantity_ordered <= 0 OR price_each <= 0")).alias(
                "nonpositive"
            ),
        )
        .repartition(n_partitions, "order_number")
        .groupBy("order_number")
        .agg(
            F.bool_or("repeated").alias("repeated"),
            F.bool_or("nonpositive").alias("nonpositive"),
        )
    )
    rules = {
        "shipped_before_ordered": F.col("shipped_date") < F.col("order_date"),
        "required_before_ordered": F.col("required_date") < F.col("order_date"),
        "shipped_without_date": (fold("status") == "shipped")
        & F.col("shipped_date").isNull(),
        "no_lines": F.col("repeated").isNull(),
        "repeated_line_number": F.col("repeated"),
        "nonpositive_line": F.col("nonpositive"),
    }
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return (
        tables["order_headers"]
        .repartition(n_partitions, "order_number")
        .join(line_flags, "order_number", "left")
        .select("order_number", violated_rule.alias("rule"), "customer_number")
        .filter("rule IS NOT NULL")
    )


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_staged_rows(read_table(spark, data_dir, "staged_rows"), TABLES)
