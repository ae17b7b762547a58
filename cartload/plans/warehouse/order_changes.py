"""Apply the order change log (CDC) to the stored orders, their status history and the sales fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.dates import month_start
from cartload.functions.money import sum_money
from cartload.functions.text import fold
from cartload.operators import sales_model as model
from cartload.operators.changes import (
    IS_LIVE,
    VERSION,
    newer_changes,
    signed_rows,
    unversioned,
    validity_periods,
)
from cartload.operators.frames import get_latest_per_key
from cartload.retail import ORDER_HEADERS
from cartload.sources.lake import Lake, LakeTable, cluster_for_write
from cartload.sources.lookups import (
    build_key_range_filter,
    split_by_keys,
    anti_join_keys,
)
from cartload.sources.scratch import materialize, materialize_with_metric, releasing
from cartload.sources.tables import SourceTables, read_table

_ORDER_KEY = ["order_number"]
_APPLIED_COLUMNS = [
    *_ORDER_KEY,
    "order_date",
    "shipped_date",
    "status",
    "customer_number",
    "op",
    *VERSION,
]


def merge_order_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert the change log into a stored copy of the orders and return the current, non-deleted orders.

    The log is split into `n_batches` batches by `received_at`, each committed atomically. Batches may overlap,
    repeat or arrive out of order, even across runs, because `order_states` keeps tombstones for deleted orders.
    """
    state_table = Lake(spark, output_dir).table("order_states", key=_ORDER_KEY)
    if not state_table.exists():
        state_table.replace(unversioned(read_table(spark, data_dir, "order_headers")))
    for batch in _split_by_received_time(
        read_table(spark, data_dir, "order_changes"), n_batches
    ):
        state_table.upsert(
            newer_changes(state_table.read(), batch, _ORDER_KEY).drop("replaced")
        )
    return (
        state_table.read()
        .filter(IS_LIVE)
        .selectExpr(*ORDER_HEADERS.column_names, "change_id AS last_change_id")
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's status history as validity periods (SCD Type 2) for point-in-time queries."""
    changes = read_table(spark, data_dir, "order_changes").withColumn(
        "status_key", fold("status")
    )
    history = validity_periods(
        model.get_orders(SourceTables(spark, data_dir)),
        changes,
        "order_number",
        "status_key",
    )
    return Lake(spark, output_dir).write("order_status_history", history)


def etl_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the sales fact table, rewriting only the affected month partitions.

    The first run builds `fact_sales_by_month`. Order lines are removed, moved or added when their order is deleted,
    changes month or arrives late. Returns the fact table's totals by month and status.
    """
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    changes = read_table(spark, data_dir, "order_changes")
    fact_table = lake.table("fact_sales_by_month", ["order_month"])
    applied_table = lake.table("applied_changes", key=_ORDER_KEY)
    if not fact_table.exists():
        applied_table.replace(
            unversioned(tables["order_headers"]).select(*_APPLIED_COLUMNS)
        )
        fact_table.replace(
            _cluster_by_month(
                _build_monthly_fact(tables["orderdetails"], tables["order_headers"])
            )
        )
    with releasing():
        _apply_changes_to_fact(
            changes, tables["orderdetails"], fact_table, applied_table
        )

    return (
        fact_table.read()
        .groupBy("order_month", "status_key", "customer_number", "order_number")
        .agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))
        .groupBy("order_month", "status_key")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("customer_number").alias("n_customers"),
            F.sum("n_lines").alias("n_lines"),
            sum_money("revenue").alias("revenue"),
        )
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue before and after the change logs: lines added, removed, edited or moved between months.

    `closing` is `opening` plus `added`, `moved_in` and `edited`, minus `removed` and `moved_out`.
    """
    tables = SourceTables(spark, data_dir)
    order_changes, line_changes = (
        read_table(spark, data_dir, name) for name in ("order_changes", "line_changes")
    )
    order_months = _compare_before_and_after(
        tables["order_headers"], order_changes, _ORDER_KEY, month_start("order_date")
    )
    line_changes = model.get_order_lines({"orderdetails": line_changes})
    line_revenue = _compare_before_and_after(
        model.get_order_lines(tables),
        line_changes,
        [*_ORDER_KEY, "product_key"],
        F.col("revenue"),
    )
    # An order's lines with the same before/after presence are classified identically, so aggregate before the join.
    grouped_lines = line_revenue.groupBy(
        *_ORDER_KEY, F.isnull("before"), F.isnull("after")
    )
    joined = grouped_lines.agg(
        F.sum("before").alias("old"), F.sum("after").alias("new")
    ).join(order_months, _ORDER_KEY)

    old_revenue = F.col("old")
    new_revenue = F.col("new")
    old_month = F.when(old_revenue.isNotNull(), F.col("before"))
    new_month = F.when(new_revenue.isNotNull(), F.col("after"))
    is_old_month = F.col("order_month") == old_month
    is_new_month = F.col("order_month") == new_month
    amounts = {
        "opening": F.when(is_old_month, old_revenue),
        "added": F.when(old_month.isNull(), new_revenue),
        "removed": F.when(new_month.isNull(), old_revenue),
        "moved_in": F.when(~is_old_month, new_revenue),
        "moved_out": F.when(~is_new_month, old_revenue),
        "edited": F.when(is_old_month & is_new_month, new_revenue - old_revenue),
        "closing": F.when(is_new_month, new_revenue),
    }
    return (
        joined.withColumn(
            "order_month", F.explode(F.array_distinct(F.array(old_month, new_month)))
        )
        .filter("order_month IS NOT NULL")
        .groupBy("order_month")
        .agg(*(sum_money(amount).alias(name) for name, amount in amounts.items()))
    )


def _compare_before_and_after(
    snapshot: DataFrame, changes: DataFrame, key_columns: list[str], value: Column
) -> DataFrame:
    """Return each key's value `before` and `after` applying the changes to the snapshot, or null if absent."""
    changed_values = changes.select(
        *key_columns, *VERSION, F.when(F.expr(IS_LIVE), value).alias("after")
    )
    joined = snapshot.select(*key_columns, value.alias("before")).join(
        get_latest_per_key(changed_values, key_columns, VERSION), key_columns, "full"
    )
    return joined.selectExpr(
        *key_columns, "before", "IF(change_id IS NULL, before, after) AS after"
    )


def _apply_changes_to_fact(
    changes: DataFrame,
    lines: DataFrame,
    fact_table: LakeTable,
    applied_table: LakeTable,
) -> None:
    """Rewrite the month partitions affected by new changes and record those changes in `applied_table`.

    `applied_table` mirrors each order's state in the fact table, so finding the affected months needs no fact scan.
    It also tracks the change log files already processed, which the scan of `changes` skips.
    """
    file_fingerprint = F.expr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    )
    processed_files = applied_table.mark("log_files") or []
    unprocessed = changes.filter(~file_fingerprint.isin(processed_files)).select(
        *_APPLIED_COLUMNS, file_fingerprint.alias("log_file")
    )
    unprocessed, new_files = materialize_with_metric(
        unprocessed, F.collect_set("log_file")
    )
    pending = materialize(newer_changes(applied_table.read(), unprocessed, _ORDER_KEY))
    (affected_months,) = (
        signed_rows(pending)
        .agg(F.collect_set(month_start("order_date").cast("string")))
        .first()
    )
    # A run that failed between the two writes may have moved lines to months not recorded in `applied_table`.
    base_version = applied_table.manifest().version
    if fact_table.mark("basis") == base_version:
        affected_months = list({*affected_months, *fact_table.mark("months")})
    if affected_months:
        affected_lines, _ = split_by_keys(
            lines.filter(build_key_range_filter(pending, "order_number")),
            pending,
            "order_number",
        )
        updated_rows = _build_monthly_fact(affected_lines, pending.filter(IS_LIVE))
        partition_filter = F.col("order_month").isin(
            [date.fromisoformat(month) for month in affected_months]
        )
        unchanged_rows = anti_join_keys(
            fact_table.read().filter(partition_filter), pending, _ORDER_KEY
        )
        merged_rows = _cluster_by_month(unchanged_rows.unionByName(updated_rows))
        fact_table.replace_partitions(
            merged_rows,
            affected_months,
            {"basis": base_version, "months": affected_months},
        )
    # Record progress last: if the run fails before this line, a retry reapplies the same changes idempotently.
    applied_table.upsert(
        pending.drop("replaced"), {"log_files": processed_files + new_files}
    )


def _build_monthly_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    sales = model.get_sales({"orderdetails": lines, "order_headers": orders})
    line_columns = [
        "order_number",
        "product_key",
        "order_line_number",
        "quantity_ordered",
        "price_each",
        "revenue",
    ]
    order_columns = ["customer_number", "order_date", "shipped_date", "status_key"]
    return sales.select(
        *line_columns, *order_columns, month_start("order_date").alias("order_month")
    )


def _cluster_by_month(fact: DataFrame) -> DataFrame:
    """Cluster fact rows by month for writing. Revenue is recomputed afterwards to keep it out of the shuffle."""
    revenue = F.expr("quantity_ordered * price_each")
    return (
        cluster_for_write(fact.drop("revenue"), ["order_month"])
        .withColumn("revenue", revenue)
        .select(*fact.columns)
    )


def _split_by_received_time(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    received_seconds = F.unix_seconds(F.col("received_at").cast("timestamp"))
    min_seconds, max_seconds = changes.agg(
        F.min(received_seconds), F.max(received_seconds)
    ).first()
    if min_seconds is None:
        return []
    batch_index = F.floor(
        (received_seconds - min_seconds) * n_batches / (max_seconds - min_seconds + 1)
    )
    return [changes.filter(batch_index == i) for i in range(n_batches)]
