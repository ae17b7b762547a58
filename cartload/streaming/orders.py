"""Incrementally maintained views of the order change log, which contains duplicate and out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import fold
from cartload.operators.changes import (
    IS_LIVE,
    VERSION,
    newer_changes,
    signed_rows,
    unversioned,
)
from cartload.operators.frames import join_summary, scalar_aggregate
from cartload.operators.sales_model import with_country
from cartload.operators.sessions import with_session_number
from cartload.sources.lake import Lake
from cartload.sources.lookups import sort_by_key, build_key_range_filter
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables, stream_table
from cartload.streaming.batches import (
    MicroBatch,
    run_available_batches,
    deduplicate_stream,
)

_ORDER_KEY = ["order_number"]
_CUSTOMER_KEY = ["customer_number"]
_STATUS_BOARD_KEY = ["status_key", "country_key"]


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest state of each changed order. Deletes leave a tombstone so older changes cannot undo them."""
    lake = Lake(spark, output_dir)
    orders_table = lake.table("changed_orders", key=_ORDER_KEY)
    state = F.struct(
        F.col("change_id").alias("last_change_id"),
        "changed_at",
        (~F.expr(IS_LIVE)).alias("is_deleted"),
        "status",
        "shipped_date",
        "customer_number",
    )
    changes = stream_table(spark, data_dir, "order_changes", files_per_batch).drop(
        "comments"
    )
    updates = (
        deduplicate_stream(changes, "change_id")
        .groupBy(*_ORDER_KEY)
        .agg(
            F.max_by(state, F.struct(*VERSION)).alias("latest"),
            F.count("*").alias("n_changes"),
        )
        .select(*_ORDER_KEY, "latest.*", "n_changes")
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert(orders_table, batch.rows)

    run_available_batches(
        updates, lake, "order_upsert", write_batch, output_mode="update"
    )
    return orders_table.read()


def stream_daily_order_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count on-time and late new orders by day and country. The lateness cutoff is 24 hours after the day ends."""
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    intake_table = lake.table("daily_order_intake")
    group_columns = ["change_date", "country_key"]
    changes = stream_table(spark, data_dir, "order_changes", files_per_batch)
    inserts = (
        deduplicate_stream(
            changes.filter("op = 'I'").select(
                *VERSION, "received_at", "customer_number"
            ),
            "change_id",
        )
        .withColumn("n_late", F.expr("bigint(datediff(received_at, changed_at) > 1)"))
        .selectExpr(
            "to_date(changed_at) AS change_date",
            "customer_number",
            "1 - n_late AS n_on_time",
            "n_late",
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.add_to_totals(
            intake_table,
            with_country(batch.rows, tables).drop("customer_number"),
            group_columns,
        )

    run_available_batches(inserts, lake, "daily_order_intake", write_batch)
    return intake_table.read()


def stream_status_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running order counts by status and country, initialized from `order_headers`.

    Each change retracts the order's previous row from the counts and adds its new one, avoiding a full recompute.
    """
    lake = Lake(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    counts_table = lake.table("status_board")
    state_table = lake.table("status_board_orders", key=_ORDER_KEY)
    customers = materialize(
        sort_by_key(
            tables["customers"].select(*_CUSTOMER_KEY, "country"), _CUSTOMER_KEY
        )
    )
    columns = [*_ORDER_KEY, "status", "shipped_date", *_CUSTOMER_KEY]
    if not counts_table.exists():
        state_table.replace(unversioned(tables["order_headers"].select(*columns)))
        counts_table.replace(
            _aggregate_status_counts(
                state_table.read().withColumn("sign", F.lit(1)), customers
            )
        )

    def write_batch(batch: MicroBatch) -> None:
        updates = materialize(newer_changes(state_table.read(), batch.rows, _ORDER_KEY))
        deltas = signed_rows(updates)
        count_deltas = _aggregate_status_counts(
            deltas, customers.filter(build_key_range_filter(deltas, "customer_number"))
        )
        # Write the counts first: a replayed batch needs the previous state if the counts were not committed.
        batch.add_to_totals(counts_table, count_deltas, _STATUS_BOARD_KEY)
        batch.upsert(state_table, updates.drop("replaced"))

    changes = stream_table(spark, data_dir, "order_changes", files_per_batch)
    run_available_batches(
        changes.select(*columns, "op", *VERSION), lake, "status_board", write_batch
    )
    return counts_table.read()


def stream_shipment_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    deadline_hours: int = 168,
) -> DataFrame:
    """Match each new order to its shipment, or flag it as overdue once the latest event time passes its deadline.

    A late insert can move an order's placement time back, making an earlier shipment eligible. Placement and shipment
    events are therefore retained, and the orders affected by each batch are matched again.
    """
    lake = Lake(spark, output_dir)
    events_table = lake.table("shipment_events", key=[*_ORDER_KEY, "changed_at"])
    event_time_table = lake.table("shipment_clock")
    shipments_table = lake.table("shipment_watch", key=_ORDER_KEY)
    deadline = F.col("placed_at") + F.lit(timedelta(hours=deadline_hours))

    def write_batch(batch: MicroBatch) -> None:
        is_shipment = (F.col("op") == "U") & (fold("status") == "shipped")
        new_events = batch.rows.filter((F.col("op") == "I") | is_shipment).select(
            *_ORDER_KEY, "op", "changed_at"
        )
        batch.append(events_table, new_events.distinct())
        history = _lookup_rows_by_key(
            events_table.read().filter(
                build_key_range_filter(new_events, "order_number")
            ),
            new_events,
            _ORDER_KEY,
        )
        placements = (
            history.filter("op = 'I'")
            .groupBy(*_ORDER_KEY)
            .agg(F.min("changed_at").alias("placed_at"))
        )
        is_on_time = (F.col("op") == "U") & F.col("changed_at").between(
            F.col("placed_at"), deadline
        )
        shipped_at = F.min(F.when(is_on_time, F.col("changed_at"))).alias("shipped_at")
        joined_df = join_summary(history, placements, _ORDER_KEY, "inner")
        batch.upsert(
            shipments_table, joined_df.groupBy(*_ORDER_KEY, "placed_at").agg(shipped_at)
        )
        event_times = batch.rows.selectExpr("changed_at AS now")
        batch.fold_in(
            event_time_table, event_times, lambda df: df.agg(F.max("now").alias("now"))
        )

    changes = stream_table(spark, data_dir, "order_changes", files_per_batch)
    run_available_batches(
        changes.select(*_ORDER_KEY, "op", "status", "changed_at"),
        lake,
        "shipment_watch",
        write_batch,
    )
    outcome = (
        F.when(F.col("shipped_at").isNotNull(), "shipped")
        .when(
            scalar_aggregate(event_time_table.read(), F.max("now")) > deadline,
            "overdue",
        )
        .otherwise("waiting")
    )
    return shipments_table.read().withColumn("outcome", outcome)


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each customer's new orders, starting a new session after more than `gap_minutes` of inactivity.

    A late order can extend a session or merge two, so each batch recomputes its customers' sessions near its time
    range. Placements and sessions are sorted by time, so reads skip data from other time ranges.
    """
    lake = Lake(spark, output_dir)
    gap = timedelta(minutes=gap_minutes)
    placements_table = lake.table("order_placements", key=["minute", *_ORDER_KEY])
    sessions_table = lake.table(
        "order_sessions", key=["first_minute", *_CUSTOMER_KEY, "session_start"]
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.append(placements_table, batch.rows.distinct())
        min_minute, max_minute = (
            minute or 0
            for minute in batch.rows.agg(F.min("minute"), F.max("minute")).first()
        )
        spans = batch.rows.selectExpr(
            *_CUSTOMER_KEY, "minute AS first_minute", "minute AS last_minute"
        )
        stale_sessions = None
        if sessions_table.exists():
            is_within_gap = f"last_minute >= {min_minute - gap_minutes} AND first_minute <= {max_minute + gap_minutes}"
            stale_sessions = _lookup_rows_by_key(
                sessions_table.read().filter(is_within_gap), batch.rows, _CUSTOMER_KEY
            )
            spans = spans.unionByName(stale_sessions.select(*spans.columns))
        sessionized_df = with_session_number(
            _filter_placements_in_spans(placements_table.read(), spans),
            *_CUSTOMER_KEY,
            "changed_at",
            gap,
        )
        updated_sessions = sessionized_df.groupBy(*_CUSTOMER_KEY, "session_no").agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            F.count_distinct("order_number").alias("n_orders"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        batch.upsert(
            sessions_table, updated_sessions.drop("session_no"), stale_sessions
        )

    inserts = stream_table(spark, data_dir, "order_changes", files_per_batch).filter(
        "op = 'I'"
    )
    minute = F.expr(
        "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01 00:00:00', changed_at) AS minute"
    )
    run_available_batches(
        inserts.select(*_CUSTOMER_KEY, *_ORDER_KEY, "changed_at", minute),
        lake,
        "order_sessions",
        write_batch,
    )
    return sessions_table.read().drop("first_minute", "last_minute")


def _filter_placements_in_spans(placements: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each customer's placements between the earliest start and the latest end of their spans."""
    bounds = F.min("first_minute").alias("first_minute"), F.max("last_minute").alias(
        "last_minute"
    )
    candidates = placements.filter(
        F.col("minute").between(*map(F.lit, spans.agg(*bounds).first()))
    )
    joined_df = join_summary(
        candidates, spans.groupBy(*_CUSTOMER_KEY).agg(*bounds), _CUSTOMER_KEY, "inner"
    )
    return materialize(
        joined_df.filter("minute BETWEEN first_minute AND last_minute").select(
            *placements.columns
        )
    )


def _lookup_rows_by_key(df: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    return materialize(
        join_summary(df, keys_df.select(*key).distinct(), key, "left_semi")
    )


def _aggregate_status_counts(
    order_deltas: DataFrame, customers: DataFrame
) -> DataFrame:
    return (
        with_country(order_deltas, {"customers": customers})
        .withColumn("status_key", fold("status"))
        .groupBy(*_STATUS_BOARD_KEY)
        .agg(
            F.sum("sign").alias("n_orders"),
            F.sum(F.expr("IF(shipped_date IS NULL, sign, 0)")).alias("n_unshipped"),
        )
    )
