"""Gap filling for time series. A series has one row per day or month, so its size is bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.frames import scalar_aggregate


def get_date_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of a date column as scalar expressions usable in any DataFrame."""
    return scalar_aggregate(df, F.min(date_col)), scalar_aggregate(df, F.max(date_col))


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    unit: Literal["day", "month"],
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row for each missing day or month in each group, with 0 in the measure columns.

    The range is `first` through `last`, defaulting to each group's own bounds. Rows after `last` are dropped.
    """
    measures = [name for name in df.columns if name not in (*group_cols, time_col)]
    window = Window.partitionBy(*group_cols).orderBy(time_col)
    period = F.col(time_col)
    step = F.expr(f"INTERVAL 1 {unit}")
    bounded = df.withColumns(
        {
            "start": period if first is None else first,
            "end": period if last is None else last,
        }
    )
    fill_ranges = bounded.filter(period <= F.col("end")).withColumns(
        {
            "start": F.when(
                F.lag(time_col).over(window).isNull(), F.col("start")
            ).otherwise(period),
            "end": F.coalesce(F.lead(time_col).over(window) - step, "end"),
        }
    )
    filled_period = F.col("filled")
    return fill_ranges.withColumn(
        "filled", F.explode(F.sequence("start", "end", step))
    ).select(
        *group_cols,
        filled_period.alias(time_col),
        *(
            F.when(filled_period == period, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
