"""Schema specs: the types, limits and key constraints that a relational source declares but Spark does not enforce."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
_SUPPORTED_TYPE = re.compile(
    r"smallint|int|bigint|decimal\(\d+,\d+\)|date|varchar\(\d+\)|text|blob"
)


@dataclass(frozen=True)
class ColumnSpec:
    """A source column definition. For a foreign key, `parent` is the name of the referenced table."""

    name: str
    declared_type: str
    required: bool = True
    parent: str | None = None

    def __post_init__(self) -> None:
        if not _SUPPORTED_TYPE.fullmatch(self.declared_type):
            raise ValueError(
                f"column {self.name} has the unsupported type {self.declared_type!r}"
            )

    @property
    def kind(self) -> str:
        """The type category: integer, decimal, date, varchar, text or blob."""
        base_type = self.declared_type.partition("(")[0]
        return "integer" if base_type in _INTEGER_BITS else base_type

    @property
    def is_number(self) -> bool:
        return self.kind in ("integer", "decimal")

    @property
    def is_string(self) -> bool:
        return self.kind in ("varchar", "text")

    @property
    def spark_type(self) -> str:
        if self.is_string:
            return "string"
        return "binary" if self.kind == "blob" else self.declared_type

    @property
    def identifier(self) -> str:
        """The column name, quoted for use in a SQL expression."""
        return quote_identifier(self.name)

    @property
    def max_length(self) -> int | None:
        """The maximum varchar length in code points, or None for other types."""
        return self._sizes[0] if self.kind == "varchar" else None

    @property
    def bounds(self) -> tuple[Decimal, Decimal]:
        """The minimum and maximum values allowed in a numeric column."""
        if self.kind == "integer":
            limit = 2 ** (_INTEGER_BITS[self.declared_type] - 1)
            return Decimal(-limit), Decimal(limit - 1)
        precision, scale = self._sizes
        max_value = Decimal(f"{'9' * precision}e-{scale}")
        return max_value.copy_negate(), max_value

    @property
    def _sizes(self) -> list[int]:
        return [int(size) for size in re.findall(r"\d+", self.declared_type)]


@dataclass(frozen=True)
class TableSpec:
    """A source table definition: its columns in declared order and its primary key column names."""

    name: str
    key: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= set(self.column_names):
            raise ValueError(
                f"the key of {self.name} must consist of its own columns, not {self.key}"
            )

    def column(self, name: str) -> ColumnSpec:
        """Look up a column spec by name."""
        return self.columns[self.column_names.index(name)]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_columns(self) -> list[ColumnSpec]:
        return [self.column(name) for name in self.key]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def ddl(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(
            f"{column.identifier} {column.spark_type}" for column in self.columns
        )


def quote_identifier(name: str) -> str:
    """Quote a column, table or namespace name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"
