"""Shipping reports: lead times and order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.money import sum_money
from cartload.operators import sales_model as model
from cartload.operators.series import get_date_bounds, fill_gaps
from cartload.sources.tables import SourceTables


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure days to ship and late shipments by country and year. Ship dates before the order date are ignored.

    The percentiles are exact. They are computed from a histogram of days to ship, which stays small regardless
    of a country's order volume.
    """
    tables = SourceTables(spark, data_dir)
    group_columns = ["country_key", "order_year"]
    group_window = Window.partitionBy(*group_columns)
    histogram = (
        model.with_country(model.get_orders(tables), tables)
        .withColumn(
            "days",
            F.expr(
                "IF(shipped_date >= order_date, datediff(shipped_date, order_date), NULL)"
            ),
        )
        .groupBy(*group_columns, "days")
        .agg(
            F.count("*").alias("n_orders"),
            F.count("days").alias("n_shipped"),
            F.count_if(
                F.expr("days IS NOT NULL AND shipped_date > required_date")
            ).alias("n_late"),
        )
        .withColumn("n_as_fast", F.sum("n_shipped").over(group_window.orderBy("days")))
        .withColumn("n_all", F.sum("n_shipped").over(group_window))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("n_as_fast") * 100 >= F.col("n_all") * percent, F.col("days"))
        )

    return histogram.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in ("n_orders", "n_shipped", "n_late")),
        F.try_divide(F.sum(F.expr("days * n_shipped")), F.sum("n_shipped")).alias(
            "mean_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of unshipped orders, and the number that are overdue.

    The backlog is a running sum of deltas emitted when an order opens, becomes overdue and ships, so the cost
    does not depend on how long orders stay open.
    """
    tables = SourceTables(spark, data_dir)
    deltas = (
        model.get_orders_with_totals(tables)
        .withColumn(
            "overdue_from", F.greatest("order_date", F.date_add("required_date", 1))
        )
        .withColumn(
            "opens",
            F.expr(
                f"int({model.NOT_CANCELLED} AND (shipped_date <= order_date) IS NOT TRUE)"
            ),
        )
        .withColumn("lapses", F.expr("IF(shipped_date <= overdue_from, 0, opens)"))
        .selectExpr(
            "order_value",
            """stack(3,
                     order_date, opens, 0,
                     overdue_from, 0, lapses,
                     IF(opens = 1, shipped_date, NULL), -opens, -lapses) AS (calendar_date, n_open, n_overdue)""",
        )
        .filter("calendar_date IS NOT NULL")
        .groupBy("calendar_date")
        .agg(
            F.sum("n_open").alias("n_open"),
            sum_money(F.expr("n_open * order_value")).alias("open_value"),
            F.sum("n_overdue").alias("n_overdue"),
        )
    )
    daily_deltas = fill_gaps(
        deltas,
        [],
        "calendar_date",
        "day",
        *get_date_bounds(tables["order_headers"], "order_date"),
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("calendar_date")
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("n_open", "open_value", "n_overdue")
        }
    )
