"""Order models: late shipment prediction and topic clustering of comments and notes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.text import extract_words
from cartload.operators import sales_model as model
from cartload.operators.frames import scalar_aggregate
from cartload.operators.learning import predict_probability
from cartload.operators.topics import cluster_texts
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables, read_table

_SHRINKAGE_ORDERS = 20
_WORDS_PER_TOPIC = 5
_MIN_TOP_WORD_FREQUENCY = 0.1
_PROBLEM_STATUSES = {
    "n_on_hold": "on hold",
    "n_disputed": "disputed",
    "n_cancelled": "cancelled",
}


def late_shipment_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the late shipment probability and actual outcome for each order placed on or after `cutoff`.

    An order is late if it ships after its required date. Features are limited to those available at order time:
    allowed lead time, order size, and historical shipping delay by country and calendar month. The model is trained
    on orders placed and shipped before `cutoff`.
    """
    tables = SourceTables(spark, data_dir)
    orders = materialize(
        model.with_country(model.get_orders_with_totals(tables), tables).select(
            "order_number",
            "country_key",
            F.month("order_date").alias("month"),
            (F.col("order_date") >= cutoff).alias("is_scored"),
            ((F.col("order_date") < cutoff) & (F.col("shipped_date") < cutoff)).alias(
                "is_history"
            ),
            (F.col("shipped_date") > F.col("required_date")).alias("was_late"),
            _log_days_until("shipped_date").alias("time_taken"),
            _log_days_until("required_date").alias("time_allowed"),
            F.log1p(F.greatest("n_lines", F.lit(0))).alias("lines"),
            F.log1p(F.greatest("units", F.lit(0))).alias("units"),
        )
    )
    history = orders.filter("is_history")
    history = history.withColumn(
        "slowness", F.col("time_taken") - scalar_aggregate(history, F.avg("time_taken"))
    )
    for key in ("country_key", "month"):
        # Smoothed target encoding: shrink the mean towards 0 for groups with few orders.
        smoothed_delay = (F.sum("slowness") / (F.count("*") + _SHRINKAGE_ORDERS)).alias(
            f"{key}_slowness"
        )
        orders = orders.join(
            materialize(history.groupBy(key).agg(smoothed_delay)), key, "left"
        ).fillna(0, f"{key}_slowness")
    features = [
        "time_allowed",
        "lines",
        "units",
        "country_key_slowness",
        "month_slowness",
    ]
    scored = predict_probability(
        orders.filter("is_history"), orders.filter("is_scored"), features, "was_late"
    )
    return scored.select("order_number", "was_late", "probability")


def order_comment_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 20
) -> DataFrame:
    """Cluster order comments into topics and count the on-hold, disputed and cancelled orders in each.

    Comments are short and repetitive, so k-means runs on the TF-IDF vectors of their distinct word sets, weighted by
    order count. Order status is not used for clustering. Returns one row per topic, largest first.
    """
    return _extract_topics(
        model.get_orders(SourceTables(spark, data_dir)).withColumnRenamed(
            "comments", "text"
        ),
        n_topics,
    )


def order_note_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 20
) -> DataFrame:
    """Cluster free-text staff notes into topics, with counts for on-hold, disputed and cancelled orders.

    The output matches `order_comment_topics` but counts notes. A note with no matching order has a null status.
    """
    notes = read_table(spark, data_dir, "order_notes").withColumnRenamed(
        "note_text", "text"
    )
    with_status = notes.join(
        model.get_orders(SourceTables(spark, data_dir)), "order_number", "left"
    )
    return _extract_topics(with_status, n_topics).withColumnRenamed(
        "n_orders", "n_notes"
    )


def _extract_topics(texts: DataFrame, n_topics: int) -> DataFrame:
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    status_counts = [
        F.count_if(F.col("status_key") == status).alias(name)
        for name, status in _PROBLEM_STATUSES.items()
    ]
    word_sets = materialize(
        texts.filter("text IS NOT NULL")
        .groupBy(
            F.sort_array(F.array_except(extract_words("text"), stop_words)).alias(
                "words"
            )
        )
        .agg(
            F.count("*").alias("n_orders"),
            *status_counts,
            F.min("order_number").alias("example_order"),
        )
        .filter("size(words) > 0")
        .withColumn("id", F.md5(F.array_join("words", " ")))
    )
    clusters = cluster_texts(
        word_sets.withColumnRenamed("n_orders", "weight"), n_topics
    )
    clustered = word_sets.join(clusters, "id")

    frequency_window = Window.partitionBy("cluster").orderBy(F.desc("n_orders"), "word")
    top_words = (
        clustered.select("cluster", "n_orders", F.explode("words").alias("word"))
        .groupBy("cluster", "word")
        .agg(F.sum("n_orders").alias("n_orders"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _WORDS_PER_TOPIC)
        .withColumn(
            "share_of_first",
            F.col("n_orders") / F.first("n_orders").over(frequency_window),
        )
        .filter(F.col("share_of_first") >= _MIN_TOP_WORD_FREQUENCY)
        .groupBy("cluster")
        .agg(F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY place) AS top_words"))
    )
    count_columns = ["n_orders", *_PROBLEM_STATUSES]
    return (
        clustered.groupBy("cluster")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max_by("example_order", F.struct("n_orders", "example_order")).alias(
                "example_order"
            ),
        )
        .join(top_words, "cluster")
        .select(
            F.row_number()
            .over(Window.orderBy(F.desc("n_orders"), "example_order"))
            .alias("topic"),
            "top_words",
            *count_columns,
            F.expr(f"({' + '.join(_PROBLEM_STATUSES)}) / n_orders AS troubled_share"),
            "example_order",
        )
    )


def _log_days_until(date_column: str) -> Column:
    return F.log1p(F.greatest(F.datediff(date_column, "order_date"), F.lit(0)))
