"""Detect schema drift in dumps and row-level changes between consecutive dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.text import fold
from cartload.naming import NameMapping
from cartload.operators.dumps import (
    FILE,
    FILE_TABLE_KEY,
    IS_VALID_TUPLE,
    parse_definition_lines,
    parse_dumps,
)
from cartload.operators.frames import create_literal_df
from cartload.operators.records import (
    build_column_metadata,
    declared_table_name,
    raw_value_by_name_sql,
)
from cartload.schema import TableSpec
from cartload.sources.scratch import materialize


def detect_schema_drift(
    lines: DataFrame, specs: Sequence[TableSpec], naming: NameMapping = NameMapping()
) -> DataFrame:
    """Return the columns added, dropped or changed in each file's last definition of a declared table."""
    mapped_names = {
        "table_name": naming.table(F.col("table_name")),
        "column_name": naming.column(F.col("column_name")),
    }
    definition_lines = materialize(
        parse_definition_lines(lines)
        .withColumns(mapped_names)
        .filter(declared_table_name(specs).isNotNull())
    )
    last_definitions = definition_lines.groupBy(*FILE_TABLE_KEY).agg(
        F.max("opened_at").alias("opened_at")
    )
    actual_df = (
        definition_lines.filter("column_name IS NOT NULL")
        .groupBy(*FILE_TABLE_KEY, "opened_at", "column_name")
        .agg(
            *(
                F.min_by(name, "line_no").alias(name)
                for name in ("found_type", "found_required")
            )
        )
        .join(last_definitions, [*FILE_TABLE_KEY, "opened_at"], "left_semi")
    )
    declared_df = last_definitions.join(
        F.broadcast(build_column_metadata(lines.sparkSession, specs)), "table_name"
    )
    drift_kind = (
        F.when(F.col("declared_type").isNull(), "added")
        .when(F.col("found_type").isNull(), "dropped")
        .when(
            F.expr(
                "declared_type != found_type OR declared_required != found_required"
            ),
            "changed",
        )
    )
    comparison_cols = [
        "declared_type",
        "found_type",
        "declared_required",
        "found_required",
    ]
    return (
        declared_df.join(actual_df, [*FILE_TABLE_KEY, "column_name"], "full")
        .select(
            *FILE_TABLE_KEY, "column_name", drift_kind.alias("drift"), *comparison_cols
        )
        .filter("drift IS NOT NULL")
    )


def diff_snapshots(
    lines: DataFrame, specs: Sequence[TableSpec], naming: NameMapping = NameMapping()
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive dump files, matching rows by primary key.

    Values are compared as decoded text. If a file has duplicate keys, the first row for each key is used.
    """
    parsed_df = materialize(
        parse_dumps(lines, specs, naming)
        .filter("declared_table IS NOT NULL")
        .drop("line_bytes")
    )
    table_schemas = create_literal_df(
        lines.sparkSession,
        (
            {
                "table_name": spec.name,
                "names": spec.column_names,
                "key_names": list(spec.key),
            }
            for spec in specs
        ),
    )
    records = (
        parsed_df.filter(IS_VALID_TUPLE)
        .join(materialize(_build_snapshot_pairs(lines, parsed_df)), FILE_TABLE_KEY)
        .join(F.broadcast(table_schemas), "table_name")
        .withColumns(
            {"row": _values_by_name("names"), "key": _values_by_name("key_names")}
        )
        .filter(F.forall("key", lambda part: part.isNotNull()))
        .withColumn("key_text", F.array_join(F.transform("key", fold), "|"))
    )
    versions = records.groupBy(
        "source_id", F.col("later_date").alias("dump_date"), "table_name", "key_text"
    ).agg(
        F.min_by("row", F.when(~F.col("is_later"), F.col("line_no"))).alias("old"),
        F.min_by("row", F.when(F.col("is_later"), F.col("line_no"))).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_cols = F.filter("names", lambda _, i: ~old[i].eqNullSafe(new[i]))
    return (
        versions.filter(~old.eqNullSafe(new))
        .join(F.broadcast(table_schemas), "table_name")
        .select(
            *FILE_TABLE_KEY,
            "key_text",
            change_kind.alias("change_kind"),
            F.when(change_kind == "update", F.array_join(changed_cols, ",")).alias(
                "changed_columns"
            ),
        )
    )


def _build_snapshot_pairs(lines: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Pair consecutive dumps of each table. A dump appears at most once as the earlier and once as the later side."""
    source_window = Window.partitionBy("source_id").orderBy("dump_date")
    files = (
        lines.select(*FILE)
        .distinct()
        .withColumn("earlier_date", F.lag("dump_date").over(source_window))
    )
    previous_table_date = F.lag("dump_date").over(
        Window.partitionBy("source_id", "table_name").orderBy("dump_date")
    )
    return (
        parsed_df.select(*FILE_TABLE_KEY)
        .distinct()
        .withColumn("earlier_date", previous_table_date)
        .join(files, [*FILE, "earlier_date"], "left_semi")
        .withColumnRenamed("dump_date", "later_date")
        .withColumn("dump_date", F.explode(F.array("earlier_date", "later_date")))
        .select(
            *FILE_TABLE_KEY,
            "later_date",
            (F.col("dump_date") == F.col("later_date")).alias("is_later"),
        )
    )


def _values_by_name(names_col: str) -> Column:
    return F.expr(f"transform({names_col}, name -> {raw_value_by_name_sql('name')})")
