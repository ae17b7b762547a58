"""Load untyped staged rows into the declared tables, nulling, coercing or quarantining invalid data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.conform import admit, as_row_text, coerce, conform, screen
from cartload.operators.counts import ReconciliationError
from cartload.operators.frames import get_latest_per_key, union_all
from cartload.operators.records import (
    bind_columns,
    partition_by_table,
    parse_staged_rows,
)
from cartload.retail import CUSTOMERS, TABLE_NAMES, TABLES
from cartload.schema import TableSpec
from cartload.session import run_concurrently
from cartload.sources.lake import Lake
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables, read_table

_RAW_ROW_COLUMNS = ["row_id", "table_name", "cells"]


def conform_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast staged rows by column name and write them to eight tables. Values that fail to cast become null.

    Returns each stored row as text, with its count of nulled values.
    """
    return _write_typed_tables(
        _read_staged_records(spark, data_dir),
        Lake(spark, output_dir),
        conform,
        "n_nulled",
    )


def coerce_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write staged rows to eight tables in non-strict mode, truncating, clamping or defaulting invalid values.

    Returns each stored row as text, with the columns that were coerced.
    """
    return _write_typed_tables(
        _read_staged_records(spark, data_dir),
        Lake(spark, output_dir),
        coerce,
        "coerced",
    )


def strict_load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid staged rows to copies of the source tables and quarantine the rest.

    A row must satisfy the NOT NULL and type constraints, and its key must not duplicate an existing or previously
    accepted row. Returns each row's validation result. The job fails if input and output row counts differ.
    """
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    staged = _read_staged_records(spark, data_dir)
    records = partition_by_table(staged)

    def load_table(spec: TableSpec) -> DataFrame:
        validated = screen(bind_columns(records, spec, _RAW_ROW_COLUMNS), spec)
        key_checked = materialize(
            admit(validated, spec, "row_id", existing=tables[spec.name])
        )
        accepted = key_checked.filter("verdict = 'accepted'").selectExpr(
            *spec.column_names
        )
        lake.table(spec.name).replace(tables[spec.name].unionByName(accepted))
        return key_checked.selectExpr(
            *_RAW_ROW_COLUMNS, "verdict", "first_arrival AS first_row_id"
        )

    unknown_table_rows = records.filter("declared_table IS NULL").selectExpr(
        *_RAW_ROW_COLUMNS, "'unknown_table' AS verdict"
    )
    validation_results = union_all(
        [*run_concurrently(spark, load_table, TABLES), unknown_table_rows]
    )
    quarantine = lake.write(
        "quarantine", validation_results.filter("verdict != 'accepted'")
    )

    inputs_and_outputs = [staged, *tables.values()], [
        quarantine,
        *map(lake.read, TABLE_NAMES),
    ]
    n_read, n_stored = run_concurrently(
        spark,
        lambda dfs: union_all(df.select() for df in dfs).count(),
        inputs_and_outputs,
    )
    if n_read != n_stored:
        raise ReconciliationError(
            f"{n_read} old and staged rows became {n_stored} stored and quarantined rows"
        )
    return validation_results.drop("cells")


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid staged row for each customer number, replacing all columns on a match.

    The first run initializes the target from `customers`. Invalid rows are written to `customer_quarantine`. Returns
    the target table with each row marked as inserted, updated or unchanged by this run.
    """
    lake = Lake(spark, output_dir)
    target = lake.table("customers")
    if not target.exists():
        target.replace(read_table(spark, data_dir, "customers"))
    existing = target.read()

    raw = bind_columns(
        _read_staged_records(spark, data_dir), CUSTOMERS, _RAW_ROW_COLUMNS
    )
    validated = materialize(screen(raw, CUSTOMERS))
    invalid = validated.filter("verdict != 'valid'").select(
        *_RAW_ROW_COLUMNS, "verdict", "first_bad_column"
    )
    lake.table("customer_quarantine").replace(invalid)

    key = list(CUSTOMERS.key)
    column_names = CUSTOMERS.column_names
    valid = validated.filter("verdict = 'valid'").select(*column_names, "row_id")
    upserts = get_latest_per_key(valid, key, ["row_id"]).drop("row_id")
    row = F.struct(*column_names)
    old_row = F.col("old_row")
    outcome = (
        F.when(old_row.isNull(), "inserted")
        .when(old_row == row, "unchanged")
        .otherwise("updated")
    )
    compared = upserts.join(existing.select(*key, row.alias("old_row")), key, "left")
    upserts = materialize(compared.select(*column_names, outcome.alias("outcome")))

    merged = target.replace(
        existing.join(upserts, key, "left_anti").unionByName(upserts.drop("outcome"))
    ).read()
    return merged.join(upserts.select(*key, "outcome"), key, "left").fillna(
        "unchanged", "outcome"
    )


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_staged_rows(read_table(spark, data_dir, "staged_rows"), TABLES)


def _write_typed_tables(
    records: DataFrame,
    lake: Lake,
    convert: Callable[[DataFrame, TableSpec], DataFrame],
    audit_column: str,
) -> DataFrame:
    by_table = partition_by_table(
        records.filter("declared_table IS NOT NULL").drop("cells")
    )

    def write_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, lake.write(
            spec.name, convert(bind_columns(by_table, spec, ["row_id"]), spec)
        )

    stored = dict(run_concurrently(lake.spark, write_table, TABLES))
    return as_row_text(stored, TABLES, ["row_id", audit_column]).select(
        "row_id", "table_name", "row_text", audit_column
    )
