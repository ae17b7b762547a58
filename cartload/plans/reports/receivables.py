"""Accounts receivable reports. Payments reference a customer, not an order, and cancelled orders are never billed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.money import to_money, sum_money
from cartload.operators import sales_model as model
from cartload.operators.frames import union_all
from cartload.operators.ordered import Ordering
from cartload.sources.tables import SourceTables, Tables

_AGING_BUCKETS = {
    "due_0_30": "age <= 30",
    "due_31_60": "age BETWEEN 31 AND 60",
    "due_61_90": "age BETWEEN 61 AND 90",
    "due_over_90": "age > 90",
}
_OLDEST_ORDER_FIRST = Ordering(["customer_number"], ["order_date", "order_number"])


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's balance (billed minus paid) and flag balances above the credit limit."""
    tables = SourceTables(spark, data_dir)
    billed = F.when(F.expr(model.NOT_CANCELLED), F.col("order_value"))
    entries = union_all(
        [
            tables["customers"].select(
                "customer_number", F.lit(True).alias("is_known"), "credit_limit"
            ),
            model.get_orders_with_totals(tables).select(
                "customer_number", billed.alias("billed")
            ),
            tables["payments"].select("customer_number", F.col("amount").alias("paid")),
        ]
    )
    return (
        entries.groupBy("customer_number")
        .agg(
            (F.count("is_known") > 0).alias("is_known"),
            sum_money("billed").alias("billed"),
            sum_money("paid").alias("paid"),
            to_money(sum_money("billed") - sum_money("paid")).alias("balance"),
            F.max("credit_limit").alias("credit_limit"),
        )
        .withColumn("over_limit", F.expr("(balance > credit_limit) IS TRUE"))
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each customer's payments to their orders, oldest first on both sides (FIFO). Refunds are excluded.

    Separate running totals map a customer's orders and payments to consecutive amount intervals starting at 0.
    Each overlap between an order interval and a payment interval is one allocation.
    """
    tables = SourceTables(spark, data_dir)
    orders = _get_billed_orders(tables).selectExpr(
        "customer_number",
        "false AS is_payment",
        "order_date AS day",
        "order_number",
        "order_value AS amount",
    )
    payments = tables["payments"].selectExpr(
        "customer_number",
        "true AS is_payment",
        "payment_date AS day",
        "check_number",
        "amount",
    )
    date_ordering = Ordering(
        ["customer_number", "is_payment"], ["day", "order_number", "check_number"]
    )
    entries = date_ordering.sliced(union_all([orders, payments]).filter("amount > 0"))
    intervals = date_ordering.running_sums(entries, ends_at=F.col("amount")).selectExpr(
        "customer_number",
        "is_payment",
        "ends_at - amount AS begins_at",
        "IF(is_payment, NULL, struct(order_number, day, ends_at)) AS owed",
        "IF(is_payment, struct(check_number, day, ends_at), NULL) AS paid",
    )
    interval_ordering = Ordering(["customer_number"], ["begins_at", "is_payment"])
    return (
        interval_ordering.fill_forward(
            interval_ordering.sliced(intervals), "owed", "paid"
        )
        .filter("owed.ends_at > begins_at AND paid.ends_at > begins_at")
        .selectExpr(
            "customer_number",
            "paid.check_number",
            "owed.order_number",
            "CAST(least(owed.ends_at, paid.ends_at) - begins_at AS DECIMAL(10,2)) AS allocated",
            "datediff(paid.day, owed.day) AS days_to_pay",
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, report_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Bucket each customer's outstanding balance by order age. Payments apply to the oldest orders first."""
    tables = SourceTables(spark, data_dir)
    credits = (
        tables["payments"]
        .filter(F.col("payment_date") <= report_day)
        .groupBy("customer_number")
        .agg((-F.sum("amount")).alias("amount"))
        .filter("amount < 0")
    )
    orders = _get_billed_orders(tables).filter(
        (F.col("order_value") > 0) & (F.col("order_date") <= report_day)
    )
    bucket_totals = [
        sum_money(F.when(F.expr(condition), F.col("open"))).alias(name)
        for name, condition in _AGING_BUCKETS.items()
    ]
    return (
        _compute_running_balance(orders, credits)
        .filter("debt > 0")
        .withColumns(
            {
                "open": F.least("debt", "amount"),
                "age": F.datediff(F.lit(report_day), "order_date"),
            }
        )
        .groupBy("customer_number")
        .agg(
            *bucket_totals,
            F.count("*").alias("n_open_orders"),
            F.min("order_date").alias("oldest_open_date"),
        )
    )


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that left a customer's balance above their credit limit, after applying same-day payments."""
    tables = SourceTables(spark, data_dir)
    credits = (
        tables["payments"]
        .groupBy("customer_number", F.col("payment_date").alias("order_date"))
        .agg((-F.sum("amount")).alias("amount"))
    )
    return (
        _compute_running_balance(_get_billed_orders(tables), credits)
        .join(tables["customers"], "customer_number")
        .filter("debt > credit_limit")
        .select(
            "order_number",
            "customer_number",
            "order_date",
            to_money("debt").alias("exposure"),
            to_money(F.expr("debt - credit_limit")).alias("excess"),
        )
    )


def _get_billed_orders(tables: Tables) -> DataFrame:
    return model.get_orders_with_totals(tables).filter(model.NOT_CANCELLED)


def _compute_running_balance(orders: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each order's `amount` and the customer's running balance (`debt`) including that order.

    Credits are negative amounts without an order number. Nulls sort first, so a credit is applied before orders
    with the same `order_date`, or before all orders if its date is null.
    """
    debits = orders.selectExpr(
        "customer_number", "order_date", "order_number", "order_value AS amount"
    )
    ledger = _OLDEST_ORDER_FIRST.sliced(union_all([debits, credits]))
    return _OLDEST_ORDER_FIRST.running_sums(ledger, debt=F.col("amount")).filter(
        "order_number IS NOT NULL"
    )
