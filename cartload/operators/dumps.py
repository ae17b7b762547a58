"""Parse SQL dump lines into records, rejected lines and table definitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions import dump_syntax
from cartload.naming import NameMapping
from cartload.operators.frames import join_summary
from cartload.operators.ordered import SLICE_COLUMN, Ordering
from cartload.operators.records import declared_table_name
from cartload.schema import TableSpec
from cartload.sources.scratch import materialize

FILE = ["source_id", "dump_date"]
LINE_KEY = [*FILE, "line_no"]
FILE_TABLE_KEY = [*FILE, "table_name"]
IS_VALID_TUPLE = "is_tuple AND reason IS NULL"

# Files are processed in slices of this many lines, regardless of file size.
LINES_PER_SLICE = 8_192
_FILE_ORDER = Ordering(FILE, ["line_no"])


def parse_dumps(
    lines: DataFrame,
    specs: Sequence[TableSpec],
    naming: NameMapping = NameMapping(),
    lines_per_slice: int = LINES_PER_SLICE,
    hex_values: bool = False,
    only_current: bool = False,
) -> DataFrame:
    """Return one row per tuple line, INSERT header and first line of a table definition, with its `table_name`.

    A tuple line (`is_tuple`) belongs to the closest preceding header in its file. It has either a rejection
    `reason` or decoded `raw_values`. With `hex_values`, the values may contain arbitrary bytes.

    Values are counted before the shuffle and decoded after it, so count-only jobs do not shuffle any line text. With
    `only_current`, values are decoded only in each source's latest file that contains the table.
    """
    text = dump_syntax.decode_line("line_bytes")
    is_tuple = F.col("is_tuple")
    is_plain = F.col("is_plain")
    classified_df = (
        lines.withColumn("is_tuple", F.col("line_bytes").cast("string").startswith("("))
        .withColumns(
            {
                SLICE_COLUMN: F.expr(f"line_no DIV {lines_per_slice}"),
                "header": F.when(~is_tuple, naming.header(dump_syntax.header(text))),
                "defined_table": F.when(
                    ~is_tuple, naming.table(dump_syntax.parse_table_name(text))
                ),
            }
        )
        .filter("is_tuple OR header IS NOT NULL OR defined_table IS NOT NULL")
        .withColumn("text", F.when(is_tuple, text))
        .withColumn("is_plain", dump_syntax.is_plain_tuple(F.col("text")))
        .withColumn(
            "n_values", dump_syntax.count_values(F.col("text"), is_plain, hex_values)
        )
    )
    reject_reason = (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.col("n_values").isNull(), "malformed")
        .when(F.col("n_values") != F.size("header.column_names"), "wrong_count")
    )
    validated_df = _FILE_ORDER.fill_forward(classified_df, "header").select(
        *LINE_KEY,
        "line_bytes",
        "is_tuple",
        "is_plain",
        "n_values",
        "header.column_names",
        F.coalesce("defined_table", "header.table_name").alias("table_name"),
        F.when(is_tuple, reject_reason).alias("reason"),
    )
    should_decode = F.expr(IS_VALID_TUPLE)
    if only_current:
        validated_df = join_summary(
            validated_df,
            _get_latest_table_dates(lines, naming),
            ["source_id", "table_name"],
        )
        should_decode &= F.col("dump_date") == F.col("latest_date")
    output_cols = {
        "declared_table": declared_table_name(specs),
        "raw_values": F.when(should_decode, dump_syntax.decode_values(text, is_plain)),
        "line_bytes": F.when(F.col("reason").isNotNull(), F.col("line_bytes")),
    }
    return validated_df.withColumns(output_cols).drop("is_plain", "latest_date")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the tuple lines that cannot be loaded, with their rejection reason and original bytes."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINE_KEY,
        "table_name",
        "reason",
        F.array_size("column_names").alias("n_columns"),
        F.when(F.col("reason") == "wrong_count", F.col("n_values")).alias("n_values"),
        F.octet_length("line_bytes").alias("n_bytes"),
        "line_bytes",
    )


def find_unsupported_inserts(lines: DataFrame) -> DataFrame:
    """Return the inserts that `parse_dumps` skips because they are not written as a header followed by tuple lines."""
    text = dump_syntax.decode_line("line_bytes")
    unsupported_df = _filter_statement_lines(lines).filter(
        dump_syntax.is_insert(text) & dump_syntax.header(text).isNull()
    )
    return unsupported_df.select(
        *LINE_KEY,
        F.octet_length("line_bytes").alias("n_bytes"),
        F.left(text, F.lit(80)).alias("opening"),
    )


def build_table_inventory(parsed_df: DataFrame) -> DataFrame:
    """Count valid and rejected lines per file for each table that has a definition or INSERT header in it."""
    valid_line_no = F.when(F.expr(IS_VALID_TUPLE), F.col("line_no"))
    return (
        parsed_df.filter("table_name IS NOT NULL")
        .groupBy(*FILE_TABLE_KEY, "declared_table")
        .agg(
            F.count(valid_line_no).alias("n_rows"),
            F.count("reason").alias("n_rejected"),
            F.min(valid_line_no).alias("first_line"),
            F.max(valid_line_no).alias("last_line"),
        )
    )


def mark_current(inventory_df: DataFrame) -> DataFrame:
    """Filter the inventory to declared tables and flag the latest file per source and table as `is_current`."""
    latest_date = F.max("dump_date").over(Window.partitionBy("source_id", "table_name"))
    return inventory_df.filter("declared_table IS NOT NULL").withColumn(
        "is_current", F.col("dump_date") == latest_date
    )


def filter_latest_files(lines: DataFrame) -> DataFrame:
    """Return the lines of each source's latest file."""
    # Materialize so the planner knows the size and can join without shuffling the lines.
    latest_dates = materialize(
        lines.groupBy("source_id").agg(F.max("dump_date").alias("dump_date"))
    )
    return join_summary(lines, latest_dates, FILE, "left_semi")


def parse_definition_lines(
    lines: DataFrame, lines_per_slice: int = LINES_PER_SLICE
) -> DataFrame:
    """Return table definition lines with their `table_name` and the definition's first line number, `opened_at`.

    Column lines also have `column_name`, `found_type` and `found_required`. A truncated definition
    ends where the next one starts.
    """
    text = F.col("text")
    table_name = dump_syntax.parse_table_name(text)
    boundary = F.struct(
        table_name.alias("table_name"), F.col("line_no").alias("opened_at")
    )
    classified_df = (
        _filter_statement_lines(lines)
        .withColumn("text", dump_syntax.decode_line("line_bytes"))
        .select(
            *LINE_KEY,
            F.expr(f"line_no DIV {lines_per_slice}").alias(SLICE_COLUMN),
            F.when(table_name.isNotNull() | text.startswith(")"), boundary).alias(
                "boundary"
            ),
            dump_syntax.parse_column_definition(text).alias("defined"),
        )
        .filter("boundary IS NOT NULL OR defined IS NOT NULL")
    )
    filled_df = _FILE_ORDER.fill_forward(classified_df, "boundary")
    return filled_df.select(*LINE_KEY, "boundary.*", "defined.*").filter(
        "table_name IS NOT NULL"
    )


def _filter_statement_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("line_bytes").cast("string").startswith("("))


def _get_latest_table_dates(lines: DataFrame, naming: NameMapping) -> DataFrame:
    """Return the latest dump date per source and table as `latest_date`, using only headers and definitions."""
    text = dump_syntax.decode_line("line_bytes")
    table_name = naming.table(
        F.coalesce(
            dump_syntax.parse_table_name(text), dump_syntax.header(text)["table_name"]
        )
    )
    by_table = _filter_statement_lines(lines).groupBy(
        "source_id", table_name.alias("table_name")
    )
    # Materialize so the planner knows the size and can join without shuffling the lines.
    return materialize(by_table.agg(F.max("dump_date").alias("latest_date")))
