"""Validate and convert values between raw strings and their declared types.

Each function returns a SQL expression string. A table needs several expressions per column, and passing them
to the JVM in one `selectExpr` is much faster than building the same tree through individual Column API calls.
"""

from __future__ import annotations

from cartload.functions.text import collation_key_sql
from cartload.schema import ColumnSpec, TableSpec

NULL_TEXT = "<null>"

# Possible domain violations for a non-null raw value, by column kind.
DOMAIN_RULES = {
    "varchar": ("too_long",),
    "integer": ("unparseable", "out_of_range"),
    "decimal": ("unparseable", "out_of_range"),
    "date": ("unparseable",),
}

# Spark's casts also accept '1e3' as a number and '2023' as a date, so validate the format first.
_TYPE_PATTERNS = {
    "integer": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def try_cast_sql(column: ColumnSpec) -> str:
    """Cast the raw value to its declared type, returning null on failure. Strings are not truncated."""
    cast_expr = f"try_cast({column.identifier} AS {column.spark_type})"
    return (
        f"IF({_matches_type_pattern_sql(column)}, {cast_expr}, NULL)"
        if column.kind in _TYPE_PATTERNS
        else cast_expr
    )


def domain_violation_sql(column: ColumnSpec) -> str:
    """Return the domain rule that the raw value violates, or null if the value is valid or null."""
    raw = column.identifier
    if column.kind == "varchar":
        return f"IF(char_length({raw}) > {column.max_length}, 'too_long', NULL)"
    if column.kind not in _TYPE_PATTERNS:
        return "CAST(NULL AS STRING)"
    violation = "'unparseable'"
    if column.is_number:
        violation = (
            f"IF({_matches_type_pattern_sql(column)}, 'out_of_range', 'unparseable')"
        )
    return (
        f"IF({raw} IS NOT NULL AND {try_cast_sql(column)} IS NULL, {violation}, NULL)"
    )


def coerced_sql(column: ColumnSpec) -> str:
    """Coerce the raw value as a non-strict database would: truncate, clamp or default to the type's zero value.

    Spark has no zero date, so invalid or missing dates are null.
    """
    raw = column.identifier
    if column.kind == "date":
        return try_cast_sql(column)
    if column.is_number:
        min_value, max_value, zero = (
            f"CAST('{n}' AS {column.spark_type})" for n in (*column.bounds, 0)
        )
        bound = f"IF(contains({raw}, '-'), {min_value}, {max_value})"
        clamped = f"coalesce(try_cast({raw} AS {column.spark_type}), {bound})"
        value = f"CASE WHEN {_matches_type_pattern_sql(column)} THEN {clamped} WHEN {raw} IS NOT NULL THEN {zero} END"
    else:
        zero = f"CAST('' AS {column.spark_type})"
        value = (
            f"left({raw}, {column.max_length})"
            if column.kind == "varchar"
            else try_cast_sql(column)
        )
    return f"coalesce({value}, {zero})" if column.required else value


def canonical_sql(column: ColumnSpec) -> str:
    """Format a typed value as a canonical string: plain digits, full-scale decimals, ISO dates, blobs as UTF-8."""
    string_expr = f"CAST({column.identifier} AS STRING)"
    return f"make_valid_utf8({string_expr})" if column.kind == "blob" else string_expr


def row_text_sql(spec: TableSpec) -> str:
    """Serialize a typed row as a pipe-delimited string, so rows from different tables can share a report."""
    values = ", ".join(
        f"coalesce({canonical_sql(column)}, '{NULL_TEXT}')" for column in spec.columns
    )
    return f"concat_ws('|', {values})"


def comparable_sql(column: ColumnSpec) -> str:
    """Normalize a typed value for comparison. As in the source, strings ignore case and trailing spaces."""
    return (
        collation_key_sql(column.identifier) if column.is_string else column.identifier
    )


def key_text_sql(spec: TableSpec) -> str:
    """Serialize a typed row's primary key as a pipe-delimited string, normalized to match the source collation."""
    key_parts = ", ".join(
        f"CAST({comparable_sql(column)} AS STRING)" for column in spec.key_columns
    )
    return f"concat_ws('|', {key_parts})"


def _matches_type_pattern_sql(column: ColumnSpec) -> str:
    return rf"({column.identifier} RLIKE r'^ *{_TYPE_PATTERNS[column.kind]} *\z')"
