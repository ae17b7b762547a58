"""Parse dump lines in the formats supported by `export_syntax` into table definitions and records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions import dump_syntax, export_syntax
from cartload.operators.dumps import FILE, FILE_TABLE_KEY, LINE_KEY, LINES_PER_SLICE
from cartload.operators.frames import union_all
from cartload.operators.ordered import SLICE_COLUMN, Ordering
from cartload.sources.scratch import materialize


def parse_definitions(
    lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Return one row per table definition: `table_name`, first `line_no`, `columns`, `primary_key` and `foreign_keys`.

    Duplicate column names keep their first occurrence. A truncated definition ends where the next one starts.
    """
    text = F.col("text")
    table_name = export_syntax.parse_table_name(text)
    boundary = F.struct(
        table_name.alias("table_name"), F.col("line_no").alias("opened_at")
    )
    parsed_cols = {
        "boundary": F.when(table_name.isNotNull() | text.startswith(")"), boundary),
        "column": export_syntax.parse_column_definition(text),
        "primary_key": export_syntax.parse_primary_key(text),
        "foreign_key": export_syntax.parse_foreign_key(text),
    }
    classified_df = (
        _decode_lines(lines, lines_per_slice)
        .filter(text.rlike(r"^(?:CREATE|\)|  )"))
        .withColumns(parsed_cols)
        .drop("text")
    )

    def collect_in_line_order(name: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.isnotnull(name), F.struct("line_no", name)))
        )[name]

    is_first_occurrence = "(column, place) -> array_position(columns.column_name, column.column_name) = place + 1"
    return (
        Ordering(FILE, ["line_no"])
        .fill_forward(classified_df, "boundary")
        .filter("boundary.table_name IS NOT NULL")
        .groupBy(*FILE, "boundary.table_name", "boundary.opened_at")
        .agg(
            collect_in_line_order("column").alias("columns"),
            F.get(collect_in_line_order("primary_key"), 0).alias("primary_key"),
            collect_in_line_order("foreign_key").alias("foreign_keys"),
        )
        .withColumn("columns", F.expr(f"filter(columns, {is_first_occurrence})"))
        .withColumnRenamed("opened_at", "line_no")
    )


def parse_records(
    lines: DataFrame, definitions: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Return one row per tuple or malformed line remainder, with its position in the line as `tuple_no`.

    Each row has its header's `table_name` and `column_names`, and either `raw_values` or a rejection `reason`
    and `rejected_text`. `definitions` is the output of `parse_definitions` for the same lines.
    """
    decoded_lines = _decode_lines(lines, lines_per_slice)
    headers = materialize(
        _parse_headers(
            decoded_lines,
            definitions.withColumn(SLICE_COLUMN, _slice_id(lines_per_slice)),
        )
    )
    values_clauses = decoded_lines.select(
        *LINE_KEY,
        SLICE_COLUMN,
        export_syntax.extract_values_clause(F.col("text")).alias("part"),
    ).filter("part <> ''")
    # Ordering by `is_data` puts a header before any tuples on the same line.
    combined_df = union_all([headers, values_clauses]).withColumn(
        "is_data", F.isnotnull("part")
    )
    filled_df = (
        Ordering(FILE, ["line_no", "is_data"])
        .fill_forward(combined_df, "header")
        .filter("is_data")
    )

    remainder_sql = "substring(part, char_length(array_join(tuples, '')) + 1)"
    exploded_df = (
        filled_df.withColumn(
            "tuples", export_syntax.extract_leading_tuples(F.col("part"))
        )
        .withColumn("n_tuples", F.size("tuples"))
        .selectExpr(
            *LINE_KEY,
            "header.*",
            "n_tuples",
            f"posexplode_outer(array_append(tuples, {remainder_sql})) AS (place, text)",
        )
        .filter("text <> ''")
        .withColumn(
            "raw_values",
            F.when(
                F.expr("place < n_tuples"), dump_syntax.decode_literals(F.col("text"))
            ),
        )
    )
    reject_reason = (
        F.when(F.isnull("raw_values"), "broken")
        .when(F.isnull("table_name"), "no_header")
        .when(F.size("raw_values") != F.size("column_names"), "wrong_count")
    )
    return exploded_df.select(
        *LINE_KEY,
        (F.col("place") + 1).alias("tuple_no"),
        "table_name",
        "column_names",
        F.when(reject_reason.isNull(), F.col("raw_values")).alias("raw_values"),
        reject_reason.alias("reason"),
        F.when(reject_reason.isNotNull(), F.col("text")).alias("rejected_text"),
    )


def _parse_headers(decoded_lines: DataFrame, definitions: DataFrame) -> DataFrame:
    """Parse each INSERT `header`. If it has no column list, use the table's closest preceding definition."""
    text = F.col("text")
    headers = decoded_lines.filter(export_syntax.is_insert_header(text)).select(
        *LINE_KEY, SLICE_COLUMN, *export_syntax.parse_insert_header(text)
    )
    table_schemas = definitions.select(
        *LINE_KEY,
        SLICE_COLUMN,
        "table_name",
        F.col("columns.column_name").alias("defined_names"),
    )
    filled_df = Ordering(FILE_TABLE_KEY, ["line_no"]).fill_forward(
        union_all([headers, table_schemas]), "defined_names"
    )
    column_names_sql = "IF(size(column_names) = 0, coalesce(defined_names, array()), column_names) AS column_names"
    return filled_df.filter("column_names IS NOT NULL").selectExpr(
        *LINE_KEY, SLICE_COLUMN, f"struct(table_name, {column_names_sql}) AS header"
    )


def _decode_lines(lines: DataFrame, lines_per_slice: int) -> DataFrame:
    return lines.select(
        *LINE_KEY,
        _slice_id(lines_per_slice).alias(SLICE_COLUMN),
        dump_syntax.decode_line("line_bytes").alias("text"),
    )


def _slice_id(lines_per_slice: int) -> Column:
    return F.expr(f"line_no DIV {lines_per_slice}")
