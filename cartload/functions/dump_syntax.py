"""Parse and format the SQL dump lines that contain schema or row data. The dump's SQL is never executed.

    CREATE TABLE `payments` (                                  start of a table definition
      `amount` decimal(10,2) NOT NULL,                         column definition
    ) DEFAULT CHARSET=latin1;                                  end of the table definition
    insert into `payments`(`check_number`,`amount`) values     INSERT header
    ('A-1','12.50'),                                           tuple line

The patterns use possessive quantifiers to keep matching linear and to prevent JVM stack overflows on values
that are hundreds of kilobytes long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.text import decode_utf8
from cartload.functions.values import canonical_sql
from cartload.schema import ColumnSpec, TableSpec

IDENTIFIER_PATTERN = r"`([^`]++)`"
_INSERT_HEADER_PATTERN = rf"(?i)^\s*+insert\s++into\s*+{IDENTIFIER_PATTERN}\s*+\((\s*+{IDENTIFIER_PATTERN}(?:\s*+,\s*+{IDENTIFIER_PATTERN})*+)\s*+\)\s*+values\z"
_CREATE_TABLE_PATTERN = rf"^CREATE TABLE {IDENTIFIER_PATTERN} \(\z"
_COLUMN_PATTERN = rf"^  {IDENTIFIER_PATTERN} ([^ ]+?)(?: (NOT|DEFAULT) NULL)?,?\z"
_ANY_INSERT_PATTERN = r"(?i)^\s*+(?:insert|replace)\s"
_UNQUOTED_LITERAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?|NULL"
_LITERAL_PATTERN = rf"'(?:[^'\\]++|\\.|'')*+'|{_UNQUOTED_LITERAL_PATTERN}"
LITERAL_OR_HEX_PATTERN = rf"0x(?:[0-9A-Fa-f]{{2}})*+|{_LITERAL_PATTERN}"
# Most tuples contain only plain literals: no commas, quotes or escapes inside strings, and no quoted 'NULL'.
_PLAIN_LITERAL_PATTERN = rf"'(?!NULL')[^',\\]*+'|{_UNQUOTED_LITERAL_PATTERN}"
_STRING_TOKEN_PATTERN = r"(?s)[^'\\]++|\\.|''"

# Escape sequences for control characters. Any other escaped character decodes to itself.
_CONTROL_ESCAPES = {r"\n": "\n", r"\r": "\r", r"\t": "\t"}


def decode_line(column_name: str) -> Column:
    """Decode a line as UTF-8 and strip insignificant trailing spaces and carriage returns."""
    return F.rtrim(decode_utf8(column_name), F.lit(" \r"))


def header(line: Column) -> Column:
    """Parse an INSERT header into a struct of `table_name` and `column_names`; null for other lines."""
    column_names = F.regexp_extract_all(
        F.regexp_extract(line, _INSERT_HEADER_PATTERN, 2), F.lit(IDENTIFIER_PATTERN), 1
    )
    fields = F.regexp_extract(line, _INSERT_HEADER_PATTERN, 1).alias(
        "table_name"
    ), column_names.alias("column_names")
    return F.when(line.rlike(_INSERT_HEADER_PATTERN), F.struct(*fields))


def is_insert(line: Column) -> Column:
    """Check whether the line starts an INSERT or REPLACE statement, even one that `header` cannot parse."""
    return line.rlike(_ANY_INSERT_PATTERN)


def parse_table_name(line: Column) -> Column:
    """Extract the table name from a CREATE TABLE line; null for other lines."""
    return F.when(
        line.rlike(_CREATE_TABLE_PATTERN),
        F.regexp_extract(line, _CREATE_TABLE_PATTERN, 1),
    )


def parse_column_definition(line: Column) -> Column:
    """Parse a column definition into `column_name`, `found_type` and `found_required`; null for other lines."""
    definition = F.struct(
        F.regexp_extract(line, _COLUMN_PATTERN, 1).alias("column_name"),
        F.regexp_extract(line, _COLUMN_PATTERN, 2).alias("found_type"),
        (F.regexp_extract(line, _COLUMN_PATTERN, 3) == "NOT").alias("found_required"),
    )
    return F.when(line.rlike(_COLUMN_PATTERN), definition)


def is_plain_tuple(line: Column) -> Column:
    """Check for a well-formed tuple that can be split on commas, which is several times faster than full parsing."""
    return _is_tuple_of(_PLAIN_LITERAL_PATTERN, line)


def count_values(line: Column, is_plain: Column, allow_hex: bool) -> Column:
    """Count the values in a tuple line; null if it is malformed. `allow_hex` accepts literals such as 0xFF."""
    n_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    n_plain_values = n_commas + line.endswith(";").cast("int")
    is_well_formed = _is_tuple_of(
        LITERAL_OR_HEX_PATTERN if allow_hex else _LITERAL_PATTERN, line
    )
    return F.when(is_plain, n_plain_values).when(
        is_well_formed, F.size(_extract_literals(line))
    )


def decode_values(line: Column, is_plain: Column) -> Column:
    """Decode a well-formed tuple into a string array: unquote strings, keep numbers as is, map bare NULL to null."""
    plain_values = F.split(
        F.replace(line.substr(F.lit(2), F.char_length(line) - 3), F.lit("'")), ","
    )
    return (
        F.when(~is_plain, decode_literals(line))
        .when(
            line.contains("NULL"), F.transform(plain_values, _decode_unquoted_literal)
        )
        .otherwise(plain_values)
    )


def decode_literals(tuple_text: Column) -> Column:
    """Decode any well-formed tuple like `decode_values`. Hex literals yield raw bytes, which may be invalid UTF-8."""
    return F.transform(_extract_literals(tuple_text), _decode_literal)


def _is_tuple_of(literal: str, line: Column) -> Column:
    return line.rlike(rf"(?s)^\((?:{literal})(?:,(?:{literal}))*+\)[,;]\z")


def _extract_literals(tuple_text: Column) -> Column:
    return F.regexp_extract_all(tuple_text, F.lit(f"(?s){LITERAL_OR_HEX_PATTERN}"), 0)


def _decode_unquoted_literal(literal: Column) -> Column:
    return F.when(literal != "NULL", literal)


def _decode_literal(literal: Column) -> Column:
    content = literal.substr(F.lit(2), F.char_length(literal) - 2)
    tokens = F.transform(
        F.regexp_extract_all(content, F.lit(_STRING_TOKEN_PATTERN), 0),
        _decode_string_token,
    )
    return (
        F.when(
            literal.startswith("0x"),
            F.unhex(F.substr(literal, F.lit(3))).cast("string"),
        )
        .when(~literal.startswith("'"), _decode_unquoted_literal(literal))
        .when(literal.contains("\\") | literal.contains("''"), F.array_join(tokens, ""))
        .otherwise(content)
    )


def _decode_string_token(piece: Column) -> Column:
    decoded = F.when(~piece.startswith("\\") & (piece != "''"), piece)
    for escape, character in _CONTROL_ESCAPES.items():
        decoded = decoded.when(piece == escape, character)
    return decoded.otherwise(F.substring(piece, 2, 1))


def format_insert_header(spec: TableSpec) -> str:
    """Format the INSERT header that precedes a table's tuples."""
    return f"insert into `{spec.name}`({','.join(column.identifier for column in spec.columns)}) values"


def format_tuple(spec: TableSpec) -> Column:
    """Format a typed row as a single-line SQL tuple, without a trailing comma or semicolon."""
    values = ", ".join(
        f"coalesce({_literal_sql(column)}, 'NULL')" for column in spec.columns
    )
    return F.expr(f"concat('(', concat_ws(',', {values}), ')')")


def _literal_sql(column: ColumnSpec) -> str:
    expr = canonical_sql(column)
    if column.kind == "integer":
        return expr
    if column.is_string or column.kind == "blob":
        # Escape backslashes first to avoid double-escaping those added for other characters.
        for character, escape_code in (
            ("\\", "\\"),
            ("'", "'"),
            ('"', '"'),
            ("\r", "r"),
            ("\n", "n"),
        ):
            expr = f"replace({expr}, chr({ord(character)}), chr(92) || chr({ord(escape_code)}))"
    quoted = f"concat(chr(39), {expr}, chr(39))"
    if column.kind == "blob":
        return f"IF(is_valid_utf8(string({column.identifier})), {quoted}, '0x' || hex({column.identifier}))"
    return quoted
