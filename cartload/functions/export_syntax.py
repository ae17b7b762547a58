"""Parse the extended SQL dump syntax produced by common export tools. The dump's SQL is never executed.

CREATE TABLE IF NOT EXISTS `payments` (
  `id` int(11) NOT NULL AUTO_INCREMENT,                    column definition with optional modifiers
  PRIMARY KEY (`id`),
  CONSTRAINT `fk` FOREIGN KEY (`id`) REFERENCES `t` (`id`)
);
INSERT INTO `payments` VALUES (1,0xFF),(2,'b');            INSERT with inline tuples and no column list
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.dump_syntax import LITERAL_OR_HEX_PATTERN, IDENTIFIER_PATTERN

_COLUMN_LIST_PATTERN = r"\(((?:\s*+`[^`]++`\s*+,?)++)\)"
_CREATE_TABLE_PATTERN = rf"^CREATE TABLE (?:IF NOT EXISTS )?{IDENTIFIER_PATTERN} \(\z"
_COLUMN_PATTERN = rf"(?s)^  {IDENTIFIER_PATTERN} ([^ ]+?)(,?| .*)\z"
_PRIMARY_KEY_PATTERN = rf"^  PRIMARY KEY {_COLUMN_LIST_PATTERN}"
_FOREIGN_KEY_PATTERN = rf"^  CONSTRAINT `[^`]++` FOREIGN KEY {_COLUMN_LIST_PATTERN} REFERENCES {IDENTIFIER_PATTERN} {_COLUMN_LIST_PATTERN}"
_INSERT_HEADER_PATTERN = rf"(?i)^\s*+insert\s++into\s*+{IDENTIFIER_PATTERN}\s*+(?:{_COLUMN_LIST_PATTERN}\s*+)?values *+"
_TUPLE_PATTERN = (
    rf"(?s)\G\((?:{LITERAL_OR_HEX_PATTERN})(?:,(?:{LITERAL_OR_HEX_PATTERN}))*+\)[,;]"
)
_MAX_DECIMAL_PRECISION = 38


def parse_table_name(line: Column) -> Column:
    """Extract the table name from a CREATE TABLE line; null for other lines."""
    return F.when(
        line.rlike(_CREATE_TABLE_PATTERN),
        F.regexp_extract(line, _CREATE_TABLE_PATTERN, 1),
    )


def parse_column_definition(line: Column) -> Column:
    """Parse a column definition into `column_name`, `column_type` and `required`; null for other lines."""
    name, column_type, modifiers = (
        F.regexp_extract(line, _COLUMN_PATTERN, group) for group in (1, 2, 3)
    )
    required = modifiers.rlike(r"\bNOT NULL\b").alias("required")
    return F.when(
        line.rlike(_COLUMN_PATTERN),
        F.struct(name.alias("column_name"), column_type.alias("column_type"), required),
    )


def parse_primary_key(line: Column) -> Column:
    """Extract the column names from a PRIMARY KEY line; null for other lines."""
    return F.when(
        line.rlike(_PRIMARY_KEY_PATTERN),
        _extract_identifiers(line, _PRIMARY_KEY_PATTERN, 1),
    )


def parse_foreign_key(line: Column) -> Column:
    """Parse a FOREIGN KEY line into `columns`, `parent_table` and `parent_columns`; null for other lines."""
    foreign_key = F.struct(
        _extract_identifiers(line, _FOREIGN_KEY_PATTERN, 1).alias("columns"),
        F.regexp_extract(line, _FOREIGN_KEY_PATTERN, 2).alias("parent_table"),
        _extract_identifiers(line, _FOREIGN_KEY_PATTERN, 3).alias("parent_columns"),
    )
    return F.when(line.rlike(_FOREIGN_KEY_PATTERN), foreign_key)


def is_insert_header(line: Column) -> Column:
    """Check whether the line starts with an INSERT header."""
    return line.rlike(_INSERT_HEADER_PATTERN)


def parse_insert_header(line: Column) -> list[Column]:
    """Parse an INSERT header into `table_name` and `column_names` (empty if there is no column list)."""
    return [
        F.regexp_extract(line, _INSERT_HEADER_PATTERN, 1).alias("table_name"),
        _extract_identifiers(line, _INSERT_HEADER_PATTERN, 2).alias("column_names"),
    ]


def extract_values_clause(line: Column) -> Column:
    """Return the text after an INSERT header, or the whole line if it starts with `(`; null for other lines."""
    return F.when(
        line.startswith("(") | is_insert_header(line),
        F.regexp_replace(line, _INSERT_HEADER_PATTERN, ""),
    )


def extract_leading_tuples(values_clause: Column) -> Column:
    """Extract consecutive tuples with their trailing comma or semicolon, stopping at the first non-matching text."""
    return F.regexp_extract_all(values_clause, F.lit(_TUPLE_PATTERN), 0)


def declared_type(column_type: str) -> str:
    """Map a source column type to a supported type, falling back to `text`."""
    if integer_match := re.fullmatch(
        r"(smallint|int|bigint)(\([0-9]+\))?", column_type
    ):
        return integer_match[1]
    if (decimal_match := re.fullmatch(r"decimal\(([0-9]+),2\)", column_type)) and int(
        decimal_match[1]
    ) >= 2:
        return f"decimal({min(int(decimal_match[1]), _MAX_DECIMAL_PRECISION)},2)"
    if column_type in ("blob", "mediumblob"):
        return "blob"
    return (
        column_type
        if re.fullmatch(r"date|varchar\([0-9]{1,9}\)", column_type)
        else "text"
    )


def _extract_identifiers(line: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(
        F.regexp_extract(line, pattern, group), F.lit(IDENTIFIER_PATTERN), 1
    )
