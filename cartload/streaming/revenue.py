"""Incrementally maintained views of order lines and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.dates import month_start
from cartload.functions.money import sum_money
from cartload.operators import sales_model as model
from cartload.operators.pairs import tiled_join
from cartload.sources.lake import Lake
from cartload.sources.lookups import sort_by_key, build_key_range_filter
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables, stream_table
from cartload.streaming.batches import MicroBatch, run_available_batches


def stream_sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly sales by product line and country as order lines arrive, including late data for any month.

    Each run builds a month and country lookup sorted by order number, so a batch scans only the key ranges it needs.
    """
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    sales_table = lake.table("monthly_sales")
    group_columns = ["line_key", "country_key", "order_month"]
    orders = model.with_country(tables["order_headers"], tables).withColumn(
        "order_month", month_start("order_date")
    )
    orders = materialize(
        sort_by_key(
            orders.select("order_number", "country_key", "order_month"),
            ["order_number"],
        )
    )
    product_hash = F.xxhash64("product_key").alias("product_hash")
    products = model.get_products(tables).select(
        product_hash, "product_key", "line_key"
    )
    products = materialize(sort_by_key(products, ["product_hash"]))

    def write_batch(batch: MicroBatch) -> None:
        sales = (
            batch.rows.join(
                orders.filter(build_key_range_filter(batch.rows, "order_number")),
                "order_number",
            )
            .join(
                products.filter(
                    build_key_range_filter(
                        batch.rows.select(product_hash), "product_hash"
                    )
                ),
                "product_key",
                "left",
            )
            .groupBy(*group_columns)
            .agg(
                F.count("*").alias("n_lines"),
                F.sum("quantity_ordered").alias("units"),
                sum_money("revenue").alias("revenue"),
            )
        )
        batch.add_to_totals(sales_table, sales, group_columns)

    lines = model.get_order_lines(
        {"orderdetails": stream_table(spark, data_dir, "orderdetails", files_per_batch)}
    )
    run_available_batches(
        lines.select("order_number", "product_key", "quantity_ordered", "revenue"),
        lake,
        "sales_dashboard",
        write_batch,
    )
    return sales_table.read()


def stream_double_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_days_apart: int = 3,
) -> DataFrame:
    """Flag suspected duplicate payments: pairs with the same customer and positive amount, within `max_days_apart`.

    Payment history is sorted by day, and each batch is compared only with the history near its own payment dates.
    """
    lake = Lake(spark, output_dir)
    duplicates_table = lake.table("double_payments")
    history_table = lake.table("seen_payments", key=["day", "customer_number"])

    def write_batch(batch: MicroBatch) -> None:
        payments = batch.rows.withColumn("is_new", F.lit(True))
        if history_table.exists():
            days = batch.rows.selectExpr(
                f"explode(sequence(day - {max_days_apart}, day + {max_days_apart})) AS day"
            )
            candidates = history_table.read().filter(
                build_key_range_filter(days, "day")
            )
            payments = payments.unionByName(
                candidates.withColumn("is_new", F.lit(False))
            )
        batch.append(
            duplicates_table, find_new_duplicate_payments(payments, max_days_apart)
        )
        # Write the history last, so that a replayed batch is not matched against its own rows.
        batch.append(history_table, batch.rows)

    payment_stream = stream_table(spark, data_dir, "payments", files_per_batch).filter(
        "amount > 0"
    )
    run_available_batches(
        payment_stream.withColumn("day", F.unix_date("payment_date")),
        lake,
        "double_payments",
        write_batch,
    )
    return duplicates_table.read()


def find_new_duplicate_payments(payments: DataFrame, max_days_apart: int) -> DataFrame:
    """Return suspected duplicate pairs in which at least one payment `is_new`. Requires a numeric `day` column.

    Payments are bucketed by date, and each is joined only to the one or two buckets that could contain a later
    duplicate. This avoids comparing a customer's recurring payments of the same amount against their entire history.
    """

    def time_bucket(offset_days: int) -> Column:
        return F.floor((F.col("day") + offset_days) / (max_days_apart + 1))

    def build_join_side(alias: str, bucket: Column) -> DataFrame:
        payment = F.struct("day", "check_number", "is_new").alias(alias)
        join_key = F.struct("customer_number", "amount", "period").alias("slot")
        return payments.withColumn("period", bucket).select(join_key, payment)

    earlier_payments = build_join_side(
        "first", F.explode(F.sequence(time_bucket(0), time_bucket(max_days_apart)))
    )
    return (
        tiled_join(earlier_payments, build_join_side("second", time_bucket(0)), "slot")
        .filter(
            f"first < second AND second.day - first.day <= {max_days_apart} AND (first.is_new OR second.is_new)"
        )
        .selectExpr(
            "slot.customer_number",
            "first.check_number AS first_check",
            "second.check_number AS second_check",
            "slot.amount",
            "second.day - first.day AS days_apart",
        )
    )
