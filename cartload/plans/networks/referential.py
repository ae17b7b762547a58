"""Create copies of the database that maintain referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.values import key_text_sql
from cartload.operators.frames import union_all
from cartload.operators.integrity import extract_referential_subset, mark_orphans
from cartload.retail import TABLES
from cartload.schema import TableSpec
from cartload.session import run_concurrently
from cartload.sources.lake import Lake
from cartload.sources.tables import SourceTables


def orphan_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables without orphaned rows and return the keys of the removed rows.

    Removal cascades until no orphans remain, and `removed_in` records the iteration that removed each row. The
    `orphan_quarantine` table stores each removed row as JSON.
    """
    lake = Lake(spark, output_dir)
    marked = mark_orphans(SourceTables(spark, data_dir), TABLES)

    def write_valid_and_get_orphans(spec: TableSpec) -> DataFrame:
        lake.table(spec.name).replace(
            marked[spec.name].filter("removed_in IS NULL").drop("removed_in")
        )
        row_json = f"to_json(struct({', '.join(spec.column_names)})) AS row_json"
        return _select_row_identifiers(
            marked[spec.name].filter("removed_in IS NOT NULL"),
            spec,
            "removed_in",
            row_json,
        )

    return lake.write(
        "orphan_quarantine",
        union_all(run_concurrently(spark, write_valid_and_get_orphans, TABLES)),
    ).drop("row_json")


def referential_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, one_in: int = 20
) -> DataFrame:
    """Write a small, referentially consistent sample of the database for development and return its row keys.

    The sample contains customers whose number is divisible by `one_in`, their orders, order lines and payments, and
    every product, product line, sales rep, manager and office they reference.
    """
    lake = Lake(spark, output_dir)
    subset = extract_referential_subset(
        SourceTables(spark, data_dir),
        TABLES,
        "customers",
        F.col("customer_number") % one_in == 0,
    )
    stored = run_concurrently(
        spark, lambda spec: lake.write(spec.name, subset[spec.name]), TABLES
    )
    return union_all(map(_select_row_identifiers, stored, TABLES))


def _select_row_identifiers(rows: DataFrame, spec: TableSpec, *more: str) -> DataFrame:
    return rows.selectExpr(
        f"{spec.name!r} AS table_name", f"{key_text_sql(spec)} AS key_text", *more
    )
