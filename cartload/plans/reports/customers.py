"""Customer behavior reports: value, retention and recent activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.dates import month_start, months_apart
from cartload.functions.money import MONEY_TYPE
from cartload.operators import sales_model as model
from cartload.operators.frames import join_summary, scalar_aggregate
from cartload.operators.ordered import Ordering
from cartload.operators.series import get_date_bounds, fill_gaps
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables

_N_SCORES = 5


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with orders from 1 to 5 on recency, frequency and revenue.

    Scores are exact quintiles. Tied values use their lowest rank, so they always get the same score.
    """
    tables = SourceTables(spark, data_dir)
    buyers = materialize(
        model.aggregate_customer_sales(tables).join(
            tables["customers"], "customer_number", "left_semi"
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order_date").cast(MONEY_TYPE),
        "frequency_score": F.col("n_orders").cast(MONEY_TYPE),
        "revenue_score": F.col("revenue"),
    }
    values = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    value_ordering = Ordering(["measure"], ["value"])
    value_counts = value_ordering.sliced(values.groupBy("measure", "value").count())
    # Collects at most five rows per measure: the minimum value for each score.
    thresholds = (
        value_ordering.running_sums(value_counts, n_through=F.col("count"))
        .withColumn("n_buyers", scalar_aggregate(buyers, F.count("*")))
        .groupBy(
            "measure", F.expr(f"1 + {_N_SCORES} * (n_through - count) DIV n_buyers")
        )
        .agg(F.min("value"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = (
            F.when(measures[name] >= min_value, score)
            for measure, score, min_value in thresholds
            if measure == name
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return buyers.withColumns({name: compute_score(name) for name in measures})


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    orders = model.get_orders(SourceTables(spark, data_dir)).withColumn(
        "month", month_start("order_date")
    )
    active_counts = (
        orders.select("customer_number", "month")
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_number"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active"))
    )
    return (
        fill_gaps(
            active_counts,
            ["cohort_month"],
            "month",
            "month",
            last=scalar_aggregate(orders, F.max("month")),
        )
        .select(
            "cohort_month",
            months_apart("cohort_month", "month").alias("months_since"),
            F.max("n_active")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            "n_active",
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def rolling_active_customers(
    spark: SparkSession, data_dir: str, window_days: int = 90
) -> DataFrame:
    """Count orders and distinct customers per country and day over a rolling window of `window_days` days.

    Each customer order date emits +1, then -1 at window expiry or the customer's next order date, whichever is first.
    A running sum of these deltas gives exact distinct counts without copying each order into every window.
    """
    tables = SourceTables(spark, data_dir)
    orders = tables["order_headers"]
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_number").orderBy("order_date")
    )
    daily_customer_orders = (
        orders.groupBy("customer_number", "order_date")
        .count()
        .withColumns(
            {
                "expiry": F.date_add("order_date", window_days),
                "next_day": next_order_date,
            }
        )
    )
    deltas = (
        model.with_country(daily_customer_orders, tables)
        .selectExpr(
            "country_key",
            """stack(3,
                     order_date, count, 1,
                     expiry, -count, 0,
                     least(expiry, next_day), 0L, -1) AS (calendar_date, n_orders, n_customers)""",
        )
        .groupBy("country_key", "calendar_date")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_customers").alias("n_customers"),
        )
    )
    daily_deltas = fill_gaps(
        deltas,
        ["country_key"],
        "calendar_date",
        "day",
        *get_date_bounds(orders, "order_date"),
    )
    cumulative_window = Window.partitionBy("country_key").orderBy("calendar_date")
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("n_orders", "n_customers")
        }
    )


def stratified_order_sample(
    spark: SparkSession,
    data_dir: str,
    one_in: int = 10,
    at_least: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Sample one in `one_in` orders per country, with inverse probability weights.

    Each country contributes a minimum of `at_least` orders, or all of them if it has fewer. The orders with the
    lowest seeded hashes are selected, so the sample depends only on the seed and the data.
    """
    tables = SourceTables(spark, data_dir)
    hash_ordering = Ordering(["stratum"], ["ticket", "order_number"])
    hashed_orders = hash_ordering.sliced(
        model.with_country(tables["order_headers"], tables).select(
            "order_number",
            F.struct("country_key").alias("stratum"),
            F.xxhash64(F.lit(seed), "order_number").alias("ticket"),
        )
    )
    sample_sizes = (
        hashed_orders.groupBy("stratum")
        .agg(F.count("*").alias("n_orders"))
        .withColumn(
            "n_sampled",
            F.least(
                "n_orders",
                F.greatest(F.ceil(F.col("n_orders") / one_in), F.lit(at_least)),
            ),
        )
    )
    return (
        join_summary(
            hash_ordering.running_sums(hashed_orders, place=F.lit(1)),
            sample_sizes,
            ["stratum"],
            "inner",
        )
        .filter("place <= n_sampled")
        .selectExpr(
            "order_number",
            "stratum.country_key",
            "n_orders",
            "n_sampled",
            "n_orders / n_sampled AS weight",
        )
    )
