"""Sales by product, region and period. Revenue is quantity times price, exact to the cent and net of returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.dates import month_start
from cartload.functions.money import to_money, sum_money, safe_divide
from cartload.operators import sales_model as model
from cartload.operators.cleaning import build_key_labels
from cartload.operators.series import get_date_bounds, fill_gaps
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables

_BASELINE_WEEKS = 7
_QUANTILE_ACCURACY = 2_000


def sales_by_product_line(
    spark: SparkSession,
    data_dir: str,
    exclude_statuses: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Rank product lines by revenue, with order and unit counts. Unknown products are grouped under null."""
    tables = SourceTables(spark, data_dir)
    ranked = (
        model.with_product_line(model.get_order_lines(tables), tables)
        .groupBy("order_number", "line_key")
        .agg(
            F.sum("quantity_ordered").alias("units"), F.sum("revenue").alias("revenue")
        )
        .join(model.get_orders(tables, exclude_statuses), "order_number", "left_semi")
        .groupBy("line_key")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        .join(
            build_key_labels(
                tables["products"], "product_line", "line_key", "product_line"
            ),
            "line_key",
            "left",
        )
        .select("line_key", "product_line", "n_orders", "units", "revenue")
        # Only one row per product line remains, so an unpartitioned window is safe.
        .withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue"))))
    )
    return ranked if top is None else ranked.filter(F.col("revenue_rank") <= top)


def sales_by_country(
    spark: SparkSession, data_dir: str, exclude_statuses: Sequence[str] = ()
) -> DataFrame:
    """Compute sales and revenue share by customer country. Unknown customers are grouped under null."""
    tables = SourceTables(spark, data_dir)
    return (
        model.with_country(
            model.aggregate_customer_sales(tables, exclude_statuses), tables
        )
        .groupBy("country_key")
        .agg(*_customer_aggregates())
        .join(
            build_key_labels(tables["customers"], "country", "country_key", "country"),
            "country_key",
            "left",
        )
        .select("country_key", "country", "n_customers", "n_orders", "revenue")
        # Only one row per country remains, so an unpartitioned window is safe.
        .withColumn(
            "revenue_share",
            safe_divide("revenue", F.sum("revenue").over(Window.partitionBy())),
        )
    )


def territory_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by territory, office and sales rep; `depth` is the number of levels a row is grouped by."""
    tables = SourceTables(spark, data_dir)
    levels = ["territory_key", "office_key", "rep_number"]
    return (
        model.aggregate_customer_sales(tables)
        .join(model.build_customer_dimension(tables), "customer_number", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            *_customer_aggregates(),
        )
        .select("depth", *levels, "n_customers", "n_orders", "revenue")
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per product line, with year-to-date totals and year-over-year ratios."""
    tables = SourceTables(spark, data_dir)
    monthly_revenue = (
        model.with_product_line(model.get_sales(tables), tables)
        .groupBy("line_key", month_start("order_date").alias("order_month"))
        .agg(sum_money("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("line_key").orderBy("order_month")
    ytd_window = Window.partitionBy("line_key", F.year("order_month")).orderBy(
        "order_month"
    )
    return fill_gaps(monthly_revenue, ["line_key"], "order_month", "month").withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "yoy_ratio": safe_divide(
                "revenue", F.lag("revenue", 12).over(month_window)
            ),
        }
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top products by revenue per country and year, excluding cancelled orders and keeping ties."""
    tables = SourceTables(spark, data_dir)
    orders = model.with_country(
        model.get_orders(tables).filter(model.NOT_CANCELLED), tables
    )
    # Spark applies the rank limit in each task before the shuffle, so partitions stay small even for large countries.
    rank_window = Window.partitionBy("country_key", "order_year").orderBy(
        F.desc("revenue")
    )
    return (
        model.get_order_lines(tables)
        .join(orders, "order_number")
        .groupBy("country_key", "order_year", "product_key")
        .agg(
            F.sum("quantity_ordered").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("revenue_rank", F.rank().over(rank_window))
        .filter(F.col("revenue_rank") <= top)
    )


def margin_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin, price realization and the number of below-cost order lines by vendor and product line."""
    tables = SourceTables(spark, data_dir)
    return (
        model.get_product_sales(tables)
        .groupBy("vendor_key", "line_key")
        .agg(
            sum_money("revenue").alias("revenue"),
            sum_money(F.expr("quantity_ordered * buy_price")).alias("cost"),
            F.sum(F.expr("quantity_ordered * msrp")).alias("list_value"),
            F.count_if(F.expr("price_each < buy_price")).alias("n_below_cost"),
        )
        .select(
            "vendor_key",
            "line_key",
            "revenue",
            "cost",
            to_money(F.expr("revenue - cost")).alias("margin"),
            safe_divide("revenue", "list_value").alias("price_realization"),
            "n_below_cost",
        )
    )


def daily_revenue_anomalies(
    spark: SparkSession, data_dir: str, tolerance: int = 6
) -> DataFrame:
    """Detect daily revenue outliers per country relative to the same weekday in the previous seven weeks.

    `baseline` is the median of those days and `spread` their median absolute deviation (MAD), so earlier outliers do
    not mask new ones. A day is flagged if it deviates from the baseline by more than `tolerance` times a nonzero MAD.
    """
    tables = SourceTables(spark, data_dir)
    daily_revenue = (
        model.with_country(
            model.get_orders_with_totals(tables).filter("n_lines IS NOT NULL"), tables
        )
        .groupBy("country_key", F.col("order_date").alias("calendar_date"))
        .agg(sum_money("order_value").alias("revenue"))
    )
    filled_revenue = fill_gaps(
        daily_revenue,
        ["country_key"],
        "calendar_date",
        "day",
        *get_date_bounds(model.get_orders(tables), "order_date"),
    )
    day_window = Window.partitionBy("country_key").orderBy("calendar_date")
    lagged_revenues = F.array(
        *(
            F.lag("revenue", 7 * week).over(day_window)
            for week in range(1, _BASELINE_WEEKS + 1)
        )
    )
    median_index = _BASELINE_WEEKS // 2
    baseline = F.col("baseline")
    spread = F.col("spread")
    return (
        filled_revenue.withColumn("earlier", lagged_revenues)
        .filter(F.element_at("earlier", -1).isNotNull())
        .withColumn("baseline", F.sort_array("earlier")[median_index])
        .withColumn(
            "spread",
            F.sort_array(F.transform("earlier", lambda value: F.abs(value - baseline)))[
                median_index
            ],
        )
        .filter(
            (spread > 0) & (F.abs(F.col("revenue") - baseline) > spread * tolerance)
        )
        .drop("earlier")
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per country. Each is an actual order value, with up to 0.05% rank error."""
    tables = SourceTables(spark, data_dir)
    orders = materialize(
        model.with_country(
            model.get_orders_with_totals(tables).filter("n_lines IS NOT NULL"), tables
        ).select(
            F.struct("country_key").alias("country"),
            "order_value",
            F.col("order_value").cast("double").alias("near"),
        )
    )
    estimates = F.approx_percentile(
        "near", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantiles = materialize(
        orders.groupBy("country")
        .agg(
            F.count("*").alias("n_orders"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("quantiles"),
        )
        .select("country", "n_orders", F.explode("quantiles").alias("percent", "near"))
    )
    # The sketch stores doubles, which lose cent precision on very large orders, so join back for the exact value.
    return (
        orders.join(quantiles, ["country", "near"])
        .groupBy("country.country_key", "percent", "n_orders")
        .agg(F.min("order_value").alias("order_value"))
    )


def _customer_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_customers"),
        F.sum("n_orders").alias("n_orders"),
        sum_money("revenue").alias("revenue"),
    ]
