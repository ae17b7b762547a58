"""Map the table and column names in a source's dumps or database to those of the declared schema."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartload.functions.text import lower_case


@dataclass(frozen=True)
class NameMapping:
    """Maps source names to declared names, leaving them unchanged by default. Aliases are keyed by source name."""

    camel_case_columns: bool = False
    table_aliases: Mapping[str, str] = field(default_factory=dict)
    column_aliases: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: Column) -> Column:
        """Map a source table name to its declared name."""
        return _resolve_alias(name, self.table_aliases, name)

    def column(self, name: Column) -> Column:
        """Map a source column name to its declared name."""
        snake_case = lower_case(F.regexp_replace(name, "(?<=[a-z0-9])(?=[A-Z])", "_"))
        return _resolve_alias(
            name, self.column_aliases, snake_case if self.camel_case_columns else name
        )

    def header(self, header: Column) -> Column:
        """Map the table and column names in a parsed header to their declared names."""
        if self == NameMapping():
            return header
        names = F.transform(header["column_names"], self.column)
        return header.withField(
            "table_name", self.table(header["table_name"])
        ).withField("column_names", names)

    def source_table(self, declared_name: str) -> str:
        """Return the source name of a declared table."""
        return _find_alias(declared_name, self.table_aliases, declared_name)

    def source_column(self, declared_name: str) -> str:
        """Return the source name of a declared column."""
        camel_case = re.sub("_(.)", lambda match: match[1].upper(), declared_name)
        return _find_alias(
            declared_name,
            self.column_aliases,
            camel_case if self.camel_case_columns else declared_name,
        )


def build_shop_name_mapping(camel_case: bool) -> NameMapping:
    """Build a shop's name mapping. camelCase shops also use `MSRP` for `msrp` and `orders` for `order_headers`."""
    return (
        NameMapping(True, {"orders": "order_headers"}, {"MSRP": "msrp"})
        if camel_case
        else NameMapping()
    )


def _resolve_alias(name: Column, aliases: Mapping[str, str], default: Column) -> Column:
    return F.coalesce(
        *(F.when(name == alias, target) for alias, target in aliases.items()), default
    )


def _find_alias(declared_name: str, aliases: Mapping[str, str], default: str) -> str:
    return next(
        (alias for alias, target in aliases.items() if target == declared_name), default
    )
