"""Validate declared constraints with set-based checks, since Parquet and Spark's catalog enforce none of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.text import count_unencodable_chars
from cartload.functions.values import (
    DOMAIN_RULES,
    comparable_sql,
    domain_violation_sql,
    try_cast_sql,
)
from cartload.operators.frames import create_literal_df, union_all
from cartload.operators.records import (
    build_column_metadata,
    explode_declared_columns,
    raw_value_by_name_sql,
)
from cartload.schema import ColumnSpec, TableSpec

COLUMN_KEY = ["table_name", "column_name"]


def count_null_violations(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Count the null values in each required column, and how many of those records omit the column entirely."""
    counts = (
        explode_declared_columns(records, specs)
        .filter("declared_required")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("raw_value").isNull()).alias("n_violations"),
            F.count_if("is_omitted").alias("n_omitted"),
        )
    )
    required_df = (
        build_column_metadata(records.sparkSession, specs)
        .filter("declared_required")
        .select(*COLUMN_KEY)
    )
    return required_df.join(counts, COLUMN_KEY, "left").fillna(0)


def count_domain_violations(
    records: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the violation count and first violating row ID for each column and domain rule of its type."""
    counts = (
        explode_declared_columns(records, specs)
        .withColumn("rule", F.expr(_violation_by_type_sql(specs)))
        .groupBy(*COLUMN_KEY, "rule")
        .agg(F.count("*").alias("n_violations"), F.min("row_id").alias("first_row_id"))
    )
    rules = create_literal_df(
        records.sparkSession,
        (
            {"table_name": spec.name, "column_name": column.name, "rule": rule}
            for spec in specs
            for column in spec.columns
            for rule in DOMAIN_RULES.get(column.kind, ())
        ),
    )
    return rules.join(counts, [*COLUMN_KEY, "rule"], "left").fillna(0, "n_violations")


def count_charset_violations(
    records: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Count affected rows and characters for text columns with values the source's character set cannot encode."""
    return (
        explode_declared_columns(records, specs)
        .filter("is_string AND octet_length(raw_value) > char_length(raw_value)")
        .withColumn("n_unstorable", count_unencodable_chars("raw_value"))
        .filter("n_unstorable > 0")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n_unstorable").alias("n_characters"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_duplicate_keys(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return duplicate primary keys, ignoring records whose key is null or invalid."""
    key_names = sorted({name for spec in specs for name in spec.key})
    keyed_df = records.withColumns(
        {name: F.expr(raw_value_by_name_sql(repr(name))) for name in key_names}
    )
    cases = " ".join(
        f"WHEN {spec.name!r} THEN {_raw_key_text_sql(spec)}" for spec in specs
    )
    return (
        keyed_df.withColumn("key_text", F.expr(f"CASE table_name {cases} END"))
        .groupBy("table_name", "key_text")
        .agg(
            F.count("key_text").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter("n_rows > 1")
    )


def count_orphans(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Count checked rows, orphan rows and distinct missing parent keys for each foreign key.

    Child rows are pre-aggregated by key, so even a heavily skewed key is looked up only once. If `scope_cols` is
    given, each group is checked as a separate database.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    join_keys = [*scope_cols, "value"]

    def check_foreign_key(spec: TableSpec, column: ColumnSpec) -> DataFrame:
        (parent_key,) = specs_by_name[column.parent].key_columns
        parent_df = tables[column.parent].selectExpr(
            *scope_cols, f"{comparable_sql(parent_key)} AS value", "true AS found"
        )
        child_df = (
            tables[spec.name]
            .selectExpr(*scope_cols, f"{comparable_sql(column)} AS value")
            .dropna()
        )
        agg_exprs = [
            f"{spec.name!r} AS child_table",
            f"{column.name!r} AS child_column",
            f"{column.parent!r} AS parent_table",
            "coalesce(sum(count), 0) AS n_checked",
            "coalesce(sum(count) FILTER (WHERE found IS NULL), 0) AS n_orphans",
            "count_if(found IS NULL) AS n_missing_keys",
        ]
        return (
            child_df.groupBy(*join_keys)
            .count()
            .join(parent_df, join_keys, "left")
            .groupBy(*scope_cols)
            .agg(*map(F.expr, agg_exprs))
        )

    return union_all(
        check_foreign_key(spec, column)
        for spec in specs
        for column in spec.foreign_keys
    )


def count_constraint_violations(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the offending rows for each violated NOT NULL, primary key and foreign key constraint in typed tables.

    A primary key shared by n rows counts as n - 1 violations.
    """

    def check_primary_key_and_nulls(spec: TableSpec) -> DataFrame:
        required_cols = [column for column in spec.columns if column.required]
        key_exprs = [F.expr(comparable_sql(column)) for column in spec.key_columns]
        null_counts = [
            F.expr(f"count_if({c.identifier} IS NULL) AS null_{i}")
            for i, c in enumerate(required_cols)
        ]
        stack_rows = [f"'primary_key', {','.join(spec.key)!r}, sum(n_rows - 1)"]
        stack_rows += [
            f"'not_null', {column.name!r}, sum(null_{i})"
            for i, column in enumerate(required_cols)
        ]
        return (
            tables[spec.name]
            .groupBy(*scope_cols, *key_exprs)
            .agg(F.count("*").alias("n_rows"), *null_counts)
            .groupBy(*scope_cols)
            .agg(
                F.expr(
                    f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule, column_names, n_violations)"
                )
            )
            .selectExpr(
                *scope_cols,
                f"{spec.name!r} AS table_name",
                "rule",
                "column_names",
                "n_violations",
            )
        )

    orphan_counts = count_orphans(tables, specs, scope_cols).selectExpr(
        *scope_cols,
        "child_table AS table_name",
        "'foreign_key' AS rule",
        "child_column AS column_names",
        "n_orphans AS n_violations",
    )
    return union_all([*map(check_primary_key_and_nulls, specs), orphan_counts]).filter(
        "n_violations > 0"
    )


def _violation_by_type_sql(specs: Sequence[TableSpec]) -> str:
    types = sorted({column.declared_type for spec in specs for column in spec.columns})
    cases = " ".join(
        f"WHEN {name!r} THEN {domain_violation_sql(ColumnSpec('raw_value', name))}"
        for name in types
    )
    return f"CASE declared_type {cases} END"


def _raw_key_text_sql(spec: TableSpec) -> str:
    """Build SQL for a raw row's primary key as text, yielding null if any part is null or invalid for its type."""
    parts = []
    for column in spec.key_columns:
        value = (
            comparable_sql(column)
            if column.is_string
            else f"CAST({try_cast_sql(column)} AS STRING)"
        )
        parts.append(
            f"IF({domain_violation_sql(column)} IS NULL, {value}, NULL)"
            if column.is_string
            else value
        )
    return " || '|' || ".join(parts)
