"""Operators on records: untyped rows from multiple tables in a single DataFrame.

Dump tuples and staged rows are both converted to records, with the columns `declared_table` (null for undeclared
tables), `column_names` and `raw_values`. They then share the same column binding, casting and validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import decode_utf8, lower_case
from cartload.operators.frames import create_literal_df
from cartload.schema import TableSpec
from cartload.sources.scratch import materialize


def declared_table_name(specs: Sequence[TableSpec]) -> Column:
    """Return `table_name` if it exactly matches a declared table, otherwise null."""
    return F.when(
        F.col("table_name").isin([spec.name for spec in specs]), F.col("table_name")
    )


def parse_staged_rows(staged_rows: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Convert staged rows to records, lowercasing column names for case-insensitive matching."""
    return staged_rows.withColumns(
        {
            "declared_table": declared_table_name(specs),
            "column_names": F.transform("cells.column_name", lower_case),
            "raw_values": F.col("cells.raw_value"),
        }
    )


def partition_by_table(records: DataFrame) -> DataFrame:
    """Materialize records partitioned by declared table, so that each table's job reads only its partition."""
    return materialize(records, ["declared_table"])


def bind_columns(
    records: DataFrame, spec: TableSpec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select one table's records with a string column per declared column, followed by `passthrough_cols`.

    Duplicate column names resolve to the first occurrence, omitted columns are null, and undeclared ones are ignored.
    """
    value_exprs = [
        f"{raw_value_by_name_sql(repr(column.name))} AS {column.identifier}"
        for column in spec.columns
    ]
    return records.filter(F.col("declared_table") == spec.name).selectExpr(
        *value_exprs, *passthrough_cols
    )


def repair_text_columns(bound_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode raw bytes in the text columns of bound records as UTF-8. Blob columns are left unchanged."""
    return bound_df.withColumns(
        {
            column.name: decode_utf8(column.name)
            for column in spec.columns
            if column.is_string
        }
    )


def raw_value_by_name_sql(name_sql: str) -> str:
    """Build a SQL expression that looks up a record's raw value by the column name that `name_sql` evaluates to."""
    return f"get(raw_values, CAST(array_position(column_names, {name_sql}) AS INT) - 1)"


def build_column_metadata(spark: SparkSession, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the declared schemas as a DataFrame with one row per column."""
    return create_literal_df(
        spark,
        (
            {
                "table_name": spec.name,
                "column_name": column.name,
                "declared_type": column.declared_type,
                "declared_required": column.required,
                "is_string": column.is_string,
            }
            for spec in specs
            for column in spec.columns
        ),
    )


def explode_declared_columns(
    records: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per record and declared column, with `raw_value` and `is_omitted`, in one scan for all tables."""
    column_metadata = F.broadcast(build_column_metadata(records.sparkSession, specs))
    return records.join(column_metadata, "table_name").withColumns(
        {
            "raw_value": F.expr(raw_value_by_name_sql("column_name")),
            "is_omitted": F.expr(
                "array_contains(column_names, column_name) IS NOT TRUE"
            ),
        }
    )
