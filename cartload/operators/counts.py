"""Compute row counts and control totals, and reconcile them with expected values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.money import MONEY_TYPE
from cartload.operators.frames import create_literal_df, union_all
from cartload.schema import ColumnSpec, TableSpec
from cartload.session import run_concurrently

# SQL template for a value's contribution to its column's control total, by column kind.
_CONTROL_TOTAL_EXPRS = {
    "integer": "CAST({} AS DECIMAL(20,0))",
    "decimal": "{}",
    "date": "unix_date({})",
    "varchar": "char_length({})",
    "text": "char_length({})",
    "blob": "octet_length({})",
}


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def count_table_rows(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the exact row count, `n_rows`, of each table, optionally grouped by `group_cols`."""
    return union_all(
        df.groupBy(*group_cols)
        .count()
        .select(
            *group_cols, F.lit(name).alias("table_name"), F.col("count").alias("n_rows")
        )
        for name, df in tables.items()
    )


def presence_status(count_col: str) -> Column:
    """Return 'missing' for a null count, 'empty' for 0, and 'ok' otherwise."""
    return (
        F.when(F.col(count_col).isNull(), "missing")
        .when(F.col(count_col) == 0, "empty")
        .otherwise("ok")
    )


def compare_counts(
    actual_df: DataFrame, expected_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Compare `n_rows` with `expected_rows`, reporting mismatches and missing tables as rows instead of raising."""
    return expected_df.join(
        actual_df.select(*join_keys, F.col("n_rows").alias("actual")),
        list(join_keys),
        "left",
    ).select(
        *(name for name in expected_df.columns if name != "expected_rows"),
        F.col("expected_rows").alias("expected"),
        "actual",
        presence_status("actual").alias("presence"),
        F.expr("(actual = expected_rows) IS TRUE").alias("passed"),
    )


def compare_named_counts(
    spark: SparkSession,
    counts: Mapping[str, DataFrame | None],
    expected_rows: Mapping[str, int],
) -> DataFrame:
    """Run `compare_counts` on single-row `n_rows` DataFrames keyed by table name. Tables without one are 'missing'."""
    empty_df = spark.createDataFrame([], "table_name string, n_rows bigint").limit(0)
    actual_dfs = [
        df.withColumn("table_name", F.lit(name))
        for name, df in counts.items()
        if df is not None
    ]
    expected_df = create_literal_df(
        spark,
        ({"table_name": name, "expected_rows": n} for name, n in expected_rows.items()),
    )
    return compare_counts(
        union_all([empty_df, *actual_dfs]), expected_df, ["table_name"]
    )


def summarize_checks(report: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate a `compare_counts` report into passed and total check counts and a one-line failure summary."""
    failure_message = F.format_string(
        "%s: %s, expected %d",
        "table_name",
        F.coalesce(
            F.concat(F.lit("got "), F.col("actual").cast("string")), F.lit("missing")
        ),
        "expected",
    )
    failures = F.collect_list(
        F.when(~F.col("passed"), F.struct("table_name", failure_message.alias("text")))
    )
    return (
        report.groupBy(*group_cols)
        .agg(
            F.count_if("passed").alias("n_passed"),
            F.count("*").alias("n_total"),
            F.array_join(F.sort_array(failures)["text"], "; ").alias("failures"),
        )
        .withColumn("passed", F.col("n_passed") == F.col("n_total"))
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each column's position, row count, null count and control total, optionally grouped by `group_cols`.

    Totals detect data loss. Numbers are summed directly, dates as days since the epoch, and text and blobs by length.
    """
    return union_all(
        _table_totals(tables[spec.name], spec, group_cols) for spec in specs
    )


def assert_reconciled(
    actual_df: DataFrame, expected_df: DataFrame, description: str
) -> None:
    """Raise `ReconciliationError` if two summaries, with one row per table or column, differ."""
    actual, expected = run_concurrently(
        actual_df.sparkSession, lambda df: set(df.collect()), [actual_df, expected_df]
    )
    if actual != expected:
        raise ReconciliationError(
            f"{description}: found {actual - expected}, expected {expected - actual}"
        )


def _table_totals(
    df: DataFrame, spec: TableSpec, group_cols: Sequence[str]
) -> DataFrame:
    totals_sql = ", ".join(
        _column_totals_sql(column, df.columns.index(column.name) + 1)
        for column in spec.columns
    )
    summary_df = df.groupBy(*group_cols).agg(F.expr(f"array({totals_sql}) AS totals"))
    return summary_df.selectExpr(
        *group_cols, f"{spec.name!r} AS table_name", "inline(totals)"
    )


def _column_totals_sql(column: ColumnSpec, position: int) -> str:
    value_sql = _CONTROL_TOTAL_EXPRS[column.kind].format(column.identifier)
    return (
        f"struct({column.name!r} AS column_name, {position} AS position, count(*) AS n_rows, "
        f"count(*) - count({column.identifier}) AS n_null, "
        f"CAST(coalesce(sum({value_sql}), 0) AS {MONEY_TYPE}) AS total)"
    )
