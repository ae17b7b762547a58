"""Sessionization that scales to any number of events per key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.frames import join_summary


def with_session_number(
    events: DataFrame, key_col: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Add `session_no`, which increments when consecutive events of a key are more than `max_gap` apart.

    Events are bucketed into intervals of `max_gap`, so only a bucket's first event can start a session. The window
    then processes one row per bucket, which bounds its size by the time range instead of the key's event count.
    """
    since_epoch = F.col(time_col) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    bucketed = events.withColumn(
        "slot", F.call_function("div", since_epoch, F.lit(max_gap))
    )
    window = Window.partitionBy(key_col).orderBy("slot")
    is_same_session = F.col("first_time") <= F.lag("last_time").over(window) + F.lit(
        max_gap
    )
    sessions = (
        bucketed.groupBy(key_col, "slot")
        .agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"))
        .withColumn("begins", ~is_same_session.eqNullSafe(True))
        .select(key_col, "slot", F.count_if("begins").over(window).alias("session_no"))
    )
    return join_summary(bucketed, sessions, [key_col, "slot"], "inner").drop("slot")
