"""Incrementally maintain customer balances and order credit holds from three change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.money import to_money, sum_money
from cartload.functions.text import fold
from cartload.operators.changes import (
    IS_LIVE,
    VERSION,
    newer_changes,
    signed_rows,
    unversioned,
)
from cartload.operators.sales_model import NOT_CANCELLED
from cartload.retail import CHANGE_LOGS, ORDER_DETAILS, ORDER_HEADERS, PAYMENTS
from cartload.schema import TableSpec
from cartload.session import run_concurrently
from cartload.sources.lake import Lake, LakeTable
from cartload.sources.lookups import build_key_range_filter
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables, Tables, stream_table
from cartload.streaming.batches import MicroBatch, run_available_batches

_IS_OPEN = "status_key IN ('on hold', 'in process')"
_OPEN_ORDER_COLUMNS = ["order_number", "customer_number", "status_key"]


def stream_credit_holds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return each open order with a recommended action based on the customer's balance and credit limit.

    A balance is the revenue from non-cancelled orders minus all payments. The `action` is 'release' for an on-hold
    order within the credit limit, 'hold' for an in-process order over the limit, and 'keep' otherwise.
    """
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    ledger = CreditLedger(lake)
    if not ledger.balances.exists():
        ledger.open_from(tables)
    # Replay any partially committed batch first, before another change log modifies the state it was computed from.
    for spec in sorted(CHANGE_LOGS, key=lambda spec: not ledger.is_unfinished(spec)):
        changes = _project_changes(
            stream_table(spark, data_dir, CHANGE_LOGS[spec], files_per_batch), spec
        )
        run_available_batches(
            changes,
            lake,
            CHANGE_LOGS[spec],
            lambda batch, spec=spec: ledger.enter(batch, spec),
        )

    is_on_hold = F.col("status_key") == "on hold"
    within_limit = F.col("balance") <= F.col("credit_limit")
    action = (
        F.when(is_on_hold & within_limit, "release")
        .when(~is_on_hold & ~within_limit, "hold")
        .otherwise("keep")
    )
    accounts = ledger.balances.read().join(
        tables["customers"], "customer_number", "full"
    )
    return (
        ledger.open_orders.read()
        .join(accounts, "customer_number", "left")
        .withColumn("balance", to_money("amount"))
        .select(*_OPEN_ORDER_COLUMNS, "balance", "credit_limit", action.alias("action"))
    )


class CreditLedger:
    """State tables for orders, order lines and payments, plus derived order values, customer balances and open orders.

    Each batch adjusts order values and balances by the delta between its new rows and the rows they supersede, which
    avoids a full recompute. Every table is sorted by its key to minimize the data scanned.
    """

    def __init__(self, lake: Lake) -> None:
        self.states = {
            spec: lake.table(f"credit_{spec.name}", key=spec.key)
            for spec in CHANGE_LOGS
        }
        self.order_values = lake.table("credit_order_values", key=["order_number"])
        self.open_orders = lake.table("credit_open_orders", key=["order_number"])
        self.balances = lake.table("credit_balances", key=["customer_number"])

    def open_from(self, tables: Tables) -> None:
        """Initialize the ledger from the source tables. Balances are written last and act as the completion marker."""

        def init_state(spec: TableSpec) -> DataFrame:
            return (
                self.states[spec]
                .replace(_project_changes(unversioned(tables[spec.name]), spec))
                .read()
            )

        orders, lines, payments = run_concurrently(
            self.balances.spark, init_state, [ORDER_HEADERS, ORDER_DETAILS, PAYMENTS]
        )
        order_values = self.order_values.replace(
            _sum_amounts_by_key(lines, "order_number")
        ).read()
        self.open_orders.replace(orders.filter(_IS_OPEN).select(*_OPEN_ORDER_COLUMNS))
        charges = (
            orders.filter(NOT_CANCELLED)
            .join(order_values, "order_number")
            .select("customer_number", "amount")
        )
        self.balances.replace(
            _sum_amounts_by_key(
                charges.unionByName(payments.select(*charges.columns)),
                "customer_number",
            )
        )

    def is_unfinished(self, spec: TableSpec) -> bool:
        """Return whether `enter` committed a batch of this change log to its first table but not to its last."""
        return self.balances.mark(CHANGE_LOGS[spec]) != self.states[spec].mark(
            CHANGE_LOGS[spec]
        )

    def enter(self, batch: MicroBatch, spec: TableSpec) -> None:
        """Apply a batch of changes to one of the three state tables and update the derived tables."""
        updates = materialize(
            newer_changes(self.states[spec].read(), batch.rows, spec.key)
        )
        deltas = balance_deltas = signed_rows(updates)
        if spec != PAYMENTS:
            live_orders = self.states[ORDER_HEADERS].read().filter(IS_LIVE)
            lookup_df = (
                self.order_values.read() if spec == ORDER_HEADERS else live_orders
            )
            balance_deltas = deltas.join(
                lookup_df.filter(build_key_range_filter(updates, "order_number")),
                "order_number",
            ).filter(NOT_CANCELLED)
        _apply_deltas(batch, self.balances, balance_deltas)
        if spec == ORDER_DETAILS:
            _apply_deltas(batch, self.order_values, deltas)
        if spec == ORDER_HEADERS:
            batch.upsert(
                self.open_orders,
                updates.filter(IS_LIVE).filter(_IS_OPEN).select(*_OPEN_ORDER_COLUMNS),
                deleted=updates,
            )
        # Write the state last: a replayed batch needs the previous rows to update any table that has not committed it.
        batch.upsert(self.states[spec], updates.drop("replaced"))


def _project_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the normalized key, operation, version, and either the order's customer and status or the `amount` owed."""
    payload_columns = {
        ORDER_HEADERS: ["customer_number", fold("status").alias("status_key")],
        ORDER_DETAILS: [F.expr("quantity_ordered * price_each AS amount")],
        PAYMENTS: [F.expr("-amount AS amount")],
    }
    key = [
        fold(column.name).alias(column.name) if column.is_string else column.name
        for column in spec.key_columns
    ]
    return changes.select(*key, *payload_columns[spec], "op", *VERSION)


def _apply_deltas(
    batch: MicroBatch, totals_table: LakeTable, deltas: DataFrame
) -> None:
    (key,) = totals_table.key
    net_deltas = materialize(
        _sum_amounts_by_key(
            deltas.selectExpr(key, "IF(sign > 0, amount, -amount) AS amount"), key
        )
    )
    current_totals = (
        totals_table.read()
        .filter(build_key_range_filter(net_deltas, key))
        .join(net_deltas, key, "left_semi")
    )
    batch.upsert(
        totals_table, _sum_amounts_by_key(net_deltas.unionByName(current_totals), key)
    )


def _sum_amounts_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(sum_money("amount").alias("amount"))
