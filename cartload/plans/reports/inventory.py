"""Inventory reports: ABC classification and days of stock cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.money import to_money
from cartload.operators import sales_model as model
from cartload.operators.frames import scalar_aggregate
from cartload.operators.ordered import Ordering
from cartload.sources.tables import SourceTables

_OPEN_STATUSES = ["in process", "on hold"]


def product_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank and classify all products by revenue: by default, A covers the first 80%, B the next 15%, C the rest."""
    tables = SourceTables(spark, data_dir)
    product_revenue = (
        model.get_sales(tables)
        .groupBy("product_key")
        .agg(F.sum("revenue").alias("revenue"))
    )
    products = model.get_products(tables).join(product_revenue, "product_key", "left")
    revenue_ordering = Ordering([], ["negated_revenue", "product_code"])
    products = revenue_ordering.sliced(
        products.withColumn("revenue", to_money("revenue")).selectExpr(
            "product_code", "revenue", "-revenue AS negated_revenue"
        )
    )
    total_revenue = scalar_aggregate(products, F.sum("revenue"))
    scaled_preceding_revenue = F.expr("100 * (cumulative_revenue - revenue)")
    abc_class = (
        F.when(F.col("revenue") <= 0, "C")
        .when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    ranked = revenue_ordering.running_sums(
        products, position=F.lit(1), cumulative_revenue=F.col("revenue")
    )
    return ranked.select(
        "product_code",
        "revenue",
        "position",
        "cumulative_revenue",
        abc_class.alias("abc_class"),
    )


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    report_day: date = date(2024, 12, 31),
    window_days: int = 90,
) -> DataFrame:
    """Compute days of stock cover per product, net of open orders, from demand over the last `window_days` days."""
    tables = SourceTables(spark, data_dir)

    def sum_units_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("quantity_ordered")))

    demand = (
        model.get_sales(tables)
        .filter(model.NOT_CANCELLED)
        .groupBy("product_key")
        .agg(
            sum_units_if(F.col("status_key").isin(_OPEN_STATUSES)).alias("open_units"),
            sum_units_if(
                F.datediff(F.lit(report_day), "order_date").between(0, window_days - 1)
            ).alias("recent_units"),
            F.max("order_date").alias("last_ordered"),
        )
    )
    days_of_cover = (
        F.expr("quantity_in_stock - open_units") * window_days / F.col("recent_units")
    )
    return (
        model.get_products(tables)
        .join(demand, "product_key", "left")
        .select(
            "product_code",
            "quantity_in_stock",
            "open_units",
            "recent_units",
            "last_ordered",
        )
        .fillna(0, ["open_units", "recent_units"])
        .withColumn("days_of_cover", F.when(F.col("recent_units") > 0, days_of_cover))
    )
