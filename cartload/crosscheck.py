"""Reference implementations of the jobs in DuckDB SQL.

Each job with an exactly defined result has a `<job>.sql` file next to its code. These queries are not tuned for
scale: they document the job and let the tests cross-check it against a second engine. The directive
`-- uses: one, other AS alias` includes the queries from those files as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from cartload.retail import TABLES


def get_crosscheck_sql(name: str) -> str:
    """Return the named query with its dependencies as CTEs. It reads the eight declared tables and feeds by name."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        sql = _load_queries()[query_name]
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in map(str.split, directive.split(",")):
                add_cte(dependency[0], dependency[-1])
        ctes.setdefault(alias, sql)

    add_cte(name, "result")
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM result"
    )


def has_crosscheck(name: str) -> bool:
    """Return whether a cross-check query with this name exists."""
    return name in _load_queries()


@cache
def _load_queries() -> dict[str, str]:
    file_queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    return file_queries | {
        "declared_columns": _declared_columns_sql(),
        "stored_values": _stored_values_sql(),
    }


def _declared_columns_sql() -> str:
    """Build a query that returns one metadata row per declared column."""
    rows = ",\n".join(
        f"('{spec.name}', '{column.name}', {position}, '{column.declared_type}', '{column.kind}', "
        f"{column.required}, {column.name in spec.key}, nullif('{column.parent or ''}', ''))"
        for spec in TABLES
        for position, column in enumerate(spec.columns, start=1)
    )
    column_list = "table_name, column_name, position, declared_type, kind, required, in_key, parent_table"
    return f"SELECT * FROM (VALUES\n{rows}) AS declared({column_list})\n"


def _stored_values_sql() -> str:
    """Build a query that unpivots the eight tables into string values, each with its normalized primary key."""
    selects = []
    for spec in TABLES:
        key_expr = " || '|' || ".join(
            f"lower(rtrim({name}::VARCHAR, ' '))" for name in spec.key
        )
        value_exprs = (
            f"decode({c.name})" if c.kind == "blob" else f"{c.name}::VARCHAR"
            for c in spec.columns
        )
        selects.append(
            f"SELECT '{spec.name}' AS table_name, {key_expr} AS key_text, unnest({spec.column_names}) AS column_name, "
            f"unnest([{', '.join(value_exprs)}]) AS value FROM {spec.name}\n"
        )
    return "UNION ALL\n".join(selects)
