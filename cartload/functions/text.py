"""String expressions that match the source database's collation and character set."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's "latin1" is U+0000 to U+00FF plus the 27 characters that Windows-1252 has at 0x80 to 0x9F.
_WINDOWS_1252_EXTRAS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_ENCODABLE_CHARS_PATTERN = rf"[\x00-\xFF{_WINDOWS_1252_EXTRAS}]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain `lower` depends on the JVM locale and differs in Turkish."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def collation_key_sql(expression: str) -> str:
    """Return the SQL expression equivalent to `fold`."""
    return f"CAST(lower(rtrim({expression}) COLLATE UNICODE) AS STRING)"


def fold(text: Column | str) -> Column:
    """Normalize text to match the source collation: lowercase it and strip trailing spaces."""
    return lower_case(F.rtrim(text))


def label(text: Column | str) -> Column:
    """Aggregate values that share a collation key into one deterministic display label."""
    return F.min(F.rtrim(text))


def decode_utf8(column_name: str) -> Column:
    """Decode a binary or string column as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def count_unencodable_chars(text: Column | str) -> Column:
    """Count the code points that the source's single-byte character set cannot encode."""
    return F.char_length(F.regexp_replace(text, _ENCODABLE_CHARS_PATTERN, ""))


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words of two or more letters."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{M}]{2,}+"), 0)
