"""Data profiling for source tables.

The exact profiles unpivot many columns into one DataFrame and group by column and value. One aggregation then covers
any number of columns, and partial aggregation reduces heavily skewed values before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.money import MONEY_TYPE
from cartload.functions.text import fold
from cartload.functions.values import comparable_sql
from cartload.operators.frames import create_literal_df, union_all
from cartload.schema import ColumnSpec, TableSpec
from cartload.sources.tables import Tables

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
_MEDIAN_ACCURACY = 2_000

TableColumns = Sequence[tuple[TableSpec, ColumnSpec]]


def compute_exact_profile(tables: Tables, specs: Sequence[TableSpec]) -> DataFrame:
    """Compute the null count, distinct count, minimum and maximum of every column, comparing values as stored.

    Columns are unpivoted separately for each table and type. This keeps grouping keys narrow, and no task has to hold
    its partition of the distinct values of all tables at once.
    """
    columns = _list_columns(specs)
    stack_args: dict[tuple[str, str], dict[int, str]] = {}
    for i, (spec, column) in enumerate(columns):
        value_type = _stacked_type(column)
        stack_args.setdefault((spec.name, value_type), {})[
            i
        ] = f"{i}, CAST({column.identifier} AS {value_type})"

    def metrics_sql(i: int) -> str:
        value = f"IF(column_no = {i}, value, NULL)"
        min_max = (
            f"make_valid_utf8(CAST({name}({value}) AS STRING)) AS {name}_value"
            for name in ("min", "max")
        )
        return (
            f"struct({i} AS column_no, sum(IF(column_no = {i} AND value IS NULL, count, 0)) AS n_null, "
            f"count({value}) AS n_distinct, {', '.join(min_max)})"
        )

    profile = union_all(
        tables[name]
        .selectExpr(
            f"stack({len(rows)}, {', '.join(rows.values())}) AS (column_no, value)"
        )
        .groupBy("column_no", "value")
        .count()
        .selectExpr(f"array({', '.join(map(metrics_sql, rows))}) AS profile")
        .selectExpr("inline(profile)")
        for (name, _), rows in stack_args.items()
    )
    named_profile = _build_column_lookup(profile, columns).join(
        profile, "column_no", "left"
    )
    return named_profile.drop("column_no").fillna(0, ["n_null", "n_distinct"])


def compute_approximate_profile(
    tables: Tables, specs: Sequence[TableSpec]
) -> DataFrame:
    """Count rows and nulls exactly and estimate distinct counts and medians, shuffling sketches instead of rows."""

    def metrics_sql(column: ColumnSpec) -> str:
        value = column.identifier
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {HLL_PRECISION})"
        median = (
            f"approx_percentile({value}, 0.5, {_MEDIAN_ACCURACY})"
            if column.is_number
            else "NULL"
        )
        if column.kind == "integer":
            # approx_percentile converts to double, which loses bigint precision. The KLL sketch preserves it.
            quantiles = f"kll_sketch_agg_bigint({value}, {_MEDIAN_ACCURACY})"
            median = f"IF(count({value}) > 0, kll_sketch_get_quantile_bigint({quantiles}, 0.5), NULL)"
        return (
            f"struct({column.name!r} AS column_name, count(*) AS n_rows, count(*) - count({value}) AS n_null, "
            f"least(hll_sketch_estimate({sketch}), count({value})) AS approx_distinct, "
            f"CAST({median} AS {MONEY_TYPE}) AS approx_median)"
        )

    return union_all(
        tables[spec.name]
        .selectExpr(f"array({', '.join(map(metrics_sql, spec.columns))}) AS profile")
        .selectExpr(f"{spec.name!r} AS table_name", "inline(profile)")
        for spec in specs
    )


def get_top_values(tables: Tables, specs: Sequence[TableSpec], top_n: int) -> DataFrame:
    """Return the most frequent normalized values of every varchar column, with their spelling variant counts."""
    columns = _list_columns(specs, "varchar")
    stacked = (
        _unpivot_columns(tables, columns, lambda column: column.identifier)
        .toDF("column_no", "spelling")
        .dropna()
    )
    by_frequency = Window.partitionBy("column_no").orderBy(
        F.desc("n_rows"), "value_key"
    )
    return (
        stacked.groupBy("column_no", "spelling")
        .count()
        .groupBy("column_no", fold("spelling").alias("value_key"))
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_spellings"))
        .withColumn("position", F.row_number().over(by_frequency))
        .filter(F.col("position") <= top_n)
        .join(F.broadcast(_build_column_lookup(stacked, columns)), "column_no")
        .select(
            "table_name",
            "column_name",
            "position",
            "value_key",
            "n_rows",
            "n_spellings",
        )
    )


def find_foreign_key_candidates(
    tables: Tables, specs: Sequence[TableSpec], min_containment: float
) -> DataFrame:
    """Find integer and varchar columns with at least `min_containment` of their distinct values in a one-column key.

    Instead of joining every column to every key, a single shuffle builds a bitmap of the columns that contain
    each distinct value. Counting the bitmaps gives the containment of all pairs.
    """
    columns = _list_columns(specs, "integer", "varchar")
    parent_tables = {
        i: spec.name
        for i, (spec, column) in enumerate(columns)
        if spec.key == (column.name,)
    }
    stacked = _unpivot_columns(tables, columns, comparable_sql)
    bitmap_words = ", ".join(
        f"bit_or(IF(column_no DIV 64 = {word_index}, shiftleft(1L, column_no % 64), 0L))"
        for word_index in range(math.ceil(len(columns) / 64))
    )

    def has_bit_sql(column_no: str | int) -> str:
        return f"getbit(bits[CAST({column_no} DIV 64 AS INT)], {column_no} % 64) = 1"

    match_counts_sql = ", ".join(
        f"struct({name!r} AS parent_table, sum(IF({has_bit_sql(i)} AND column_no != {i}, count, 0)) AS n_found)"
        for i, name in parent_tables.items()
    )
    slot_cols = stacked.columns[1:]
    bitmaps = (
        stacked.dropna("all", subset=slot_cols)
        .groupBy(*slot_cols)
        .agg(F.expr(f"array({bitmap_words}) AS bits"))
    )
    return (
        bitmaps.groupBy("bits")
        .count()
        .withColumn("column_no", F.expr(f"explode(sequence(0, {len(columns) - 1}))"))
        .filter(has_bit_sql("column_no"))
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_values"),
            F.expr(f"array({match_counts_sql}) AS found"),
        )
        .join(F.broadcast(_build_column_lookup(stacked, columns)), "column_no")
        .selectExpr(
            "table_name AS child_table",
            "column_name AS child_column",
            "n_values",
            "inline(found)",
        )
        .select("child_table", "child_column", "parent_table", "n_values", "n_found")
        .withColumn("containment", F.col("n_found") / F.col("n_values"))
        .filter((F.col("n_found") > 0) & (F.col("containment") >= min_containment))
    )


def find_heavy_hitters(
    df: DataFrame, column: ColumnSpec, min_share: float
) -> DataFrame:
    """Return every value found in at least `min_share` of the rows, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is sized to keep the error
    well below a quarter of `min_share`, so a threshold at three quarters of it separates the two cases.
    """
    n_counters = math.ceil(24 / min_share)
    max_items = math.ceil(2 / min_share)
    sketch = f"approx_top_k({comparable_sql(column)}, {max_items}, {n_counters})"
    return (
        df.selectExpr(f"{sketch} AS heaviest", "count(*) AS table_rows")
        .selectExpr("inline(heaviest)", "table_rows")
        .filter(F.col("count") >= F.col("table_rows") * (0.75 * min_share))
        .selectExpr(
            "CAST(item AS STRING) AS key_text", "count AS approx_rows", "table_rows"
        )
    )


def _list_columns(specs: Sequence[TableSpec], *kinds: str) -> TableColumns:
    return [
        (spec, column)
        for spec in specs
        for column in spec.columns
        if not kinds or column.kind in kinds
    ]


def _build_column_lookup(df: DataFrame, columns: TableColumns) -> DataFrame:
    return create_literal_df(
        df.sparkSession,
        (
            {"column_no": i, "table_name": spec.name, "column_name": column.name}
            for i, (spec, column) in enumerate(columns)
        ),
    )


def _stacked_type(column: ColumnSpec) -> str:
    return "bigint" if column.kind == "integer" else column.spark_type


def _unpivot_columns(
    tables: Tables, columns: TableColumns, value_sql: Callable[[ColumnSpec], str]
) -> DataFrame:
    """Unpivot to one row per value: `column_no`, then one slot column per type, null except for the value's type."""
    types = sorted({_stacked_type(column) for _, column in columns})
    slots_sql = ", ".join(f"slot_{i}" for i in range(len(types)))
    stack_args: dict[str, list[str]] = {}
    for i, (spec, column) in enumerate(columns):
        values = (
            f"CAST({value_sql(column) if _stacked_type(column) == name else 'NULL'} AS {name})"
            for name in types
        )
        stack_args.setdefault(spec.name, []).append(f"{i}, {', '.join(values)}")
    return union_all(
        tables[name].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (column_no, {slots_sql})"
        )
        for name, rows in stack_args.items()
    )
