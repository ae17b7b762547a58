"""Restore dumps of arbitrary databases from their own DDL, without a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartload.functions.export_syntax import declared_type
from cartload.functions.money import to_money
from cartload.functions.text import lower_case
from cartload.operators import exports
from cartload.operators.conform import coerce
from cartload.operators.counts import compute_control_totals
from cartload.operators.dumps import FILE_TABLE_KEY, LINE_KEY, filter_latest_files
from cartload.operators.frames import get_latest_per_key, union_all
from cartload.operators.records import repair_text_columns
from cartload.schema import ColumnSpec, TableSpec
from cartload.session import run_concurrently
from cartload.sources.dump_files import read_dump_lines
from cartload.sources.lake import Lake
from cartload.sources.scratch import materialize

_LINEAGE_COLUMNS = [*LINE_KEY, "tuple_no"]
_IS_RESTORED = "restored"
# Spark's planning time grows superlinearly with the number of tables a job reads.
_TABLES_PER_JOB = 8
_CONTROL_TOTALS_SCHEMA = "source_id long, stored_as string, position int, n_rows long, n_null long, total decimal(38,2)"


def restore_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore each source's latest dump from its own DDL and catalog the restored tables.

    Each table uses its last definition, and values are coerced in non-strict mode. Sources that define a table with
    the same columns, in any order, share one lake table. `export_catalogue` records its name in `stored_as`, along
    with each column's position, type and keys. Rejected tuples are written to `export_rejects`. Returns the catalog
    with control totals for the stored rows.
    """
    lake = Lake(spark, output_dir)
    lines = filter_latest_files(read_dump_lines(spark, data_dir, "export_lines"))
    definitions = materialize(exports.parse_definitions(lines))
    tables = materialize(
        get_latest_per_key(definitions, FILE_TABLE_KEY, ["line_no"]).withColumn(
            "stored_as", _storage_name()
        )
    )
    # One row per target table, using the column order of the source with the lowest ID.
    targets = materialize(
        tables.groupBy("stored_as").agg(
            F.min_by("columns", "source_id").alias("columns")
        )
    )

    values_sql = "transform(columns.column_name, name -> get(raw_values, int(array_position(column_names, name)) - 1))"
    records = materialize(
        exports.parse_records(lines, definitions)
        .join(
            tables.select(*FILE_TABLE_KEY, "stored_as").join(targets, "stored_as"),
            FILE_TABLE_KEY,
            "left",
        )
        .withColumn(
            "reason",
            F.expr("coalesce(reason, IF(stored_as IS NULL, 'no_definition', NULL))"),
        )
        .selectExpr(
            *_LINEAGE_COLUMNS,
            "table_name",
            "reason",
            "rejected_text",
            f"IF(reason IS NULL, {values_sql}, raw_values) AS raw_values",
            "IF(reason IS NULL, stored_as, NULL) AS stored_as",
        )
        .hint("rebalance", "stored_as"),
        ["stored_as"],
    )
    lake.table("export_rejects").replace(
        records.filter("stored_as IS NULL").drop("stored_as")
    )

    schemas = dict(targets.collect())
    totals = run_concurrently(
        spark, lambda name: _restore_table(lake, name, schemas[name], records), schemas
    )
    for table in (
        lake.table(name) for name in lake.table_names() if name not in schemas
    ):
        if table.mark(_IS_RESTORED):
            table.replace(table.read().limit(0))

    totals = run_concurrently(
        spark,
        lambda batch: materialize(union_all(batch)),
        batched(totals, _TABLES_PER_JOB),
    )
    column_names = targets.selectExpr(
        "stored_as", "posexplode(columns.column_name) AS (pos, column_name)"
    )
    control_totals = (
        union_all([spark.createDataFrame([], _CONTROL_TOTALS_SCHEMA).limit(0), *totals])
        .join(
            column_names.selectExpr("stored_as", "pos + 1 AS position", "column_name"),
            ["stored_as", "position"],
        )
        .drop("position")
    )
    metadata_columns = [
        "column_name",
        "position",
        "column_type",
        "required",
        "key_position",
        "parent_table",
    ]
    return (
        lake.write("export_catalogue", _build_catalog(tables))
        .join(control_totals, ["source_id", "stored_as", "column_name"], "left")
        .select(
            *FILE_TABLE_KEY,
            *metadata_columns,
            "n_rows",
            "n_null",
            to_money("total").alias("total"),
        )
        .fillna(0, ["n_rows", "n_null"])
    )


def _storage_name() -> Column:
    """Build a path-safe table name that is identical for definitions differing only in column order."""
    sanitized_name = F.regexp_replace(
        lower_case(F.substring("table_name", 1, 40)), "[^a-z0-9]", "_"
    )
    schema_hash = F.substring(
        F.sha2(F.to_json(F.struct("table_name", F.sort_array("columns"))), 256), 1, 16
    )
    return F.concat_ws("_", F.lit("restored"), sanitized_name, schema_hash)


def _build_catalog(tables: DataFrame) -> DataFrame:
    first_foreign_key_sql = "get(filter(foreign_keys, key -> array_contains(key.columns, col.column_name)), 0)"
    return (
        tables.select("*", F.posexplode("columns"))
        .withColumn("parent", F.expr(first_foreign_key_sql))
        .selectExpr(
            *FILE_TABLE_KEY,
            "stored_as",
            "pos + 1 AS position",
            "col.*",
            "nullif(int(array_position(primary_key, col.column_name)), 0) AS key_position",
            "parent.parent_table",
            "get(parent.parent_columns, int(array_position(parent.columns, col.column_name)) - 1) AS parent_column",
        )
    )


def _restore_table(
    lake: Lake, name: str, columns: Sequence[Row], records: DataFrame
) -> DataFrame:
    """Write one table and return its control totals per source.

    Intermediate steps use positional column names, since the originals may not be valid identifiers.
    """
    column_specs = (
        ColumnSpec(f"c{n}", declared_type(c.column_type), c.required)
        for n, c in enumerate(columns)
    )
    # Including line_no keeps the spec valid even if the definition has no columns.
    spec = TableSpec(
        name, ("line_no",), (*column_specs, ColumnSpec("line_no", "bigint"))
    )
    raw = records.filter(F.col("stored_as") == name).selectExpr(
        *(f"raw_values[{n}] AS c{n}" for n in range(len(columns))), *_LINEAGE_COLUMNS
    )
    typed = coerce(
        repair_text_columns(
            raw.withColumn("line_no", F.col("line_no").cast("string")), spec
        ),
        spec,
    ).drop("coerced")
    names = _deduplicate_column_names(
        [column.column_name for column in columns] + typed.columns[len(columns) :]
    )
    stored = lake.table(name).replace(typed.toDF(*names), {_IS_RESTORED: True}).read()
    totals = compute_control_totals(
        {name: stored.toDF(*typed.columns)}, [spec], ["source_id"]
    )
    return totals.drop("column_name").withColumnRenamed("table_name", "stored_as")


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to names that collide with an earlier name, ignoring case as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
