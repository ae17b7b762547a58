"""Skew-resistant running totals, forward fill, lag and lead.

A plain window sends a whole group to one task. Here each group is split into consecutive slices: the window runs
within each slice, and the carry-over from other slices comes from an aggregate with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartload.session import get_shuffle_partitions
from cartload.sources.scratch import materialize

SLICE_COLUMN = "slice_no"


@dataclass(frozen=True)
class Ordering:
    """Window operations partitioned by `group` and sorted ascending by `order`.

    Group columns must not be null, and the order must have no ties. The methods expect a `SLICE_COLUMN` that is
    non-decreasing in sort order: add it with `sliced`, or derive it from a dense row number. In the latter case the
    input must not already be partitioned by group, or Spark would skip the shuffle.
    """

    group: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into numbered slices of roughly equal size, regardless of skew."""
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.group, *self.order
        )
        # Range bounds are sampled, so materialize to keep slice numbers stable downstream.
        return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    def running_sums(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add an inclusive running total of each non-null amount, named after its keyword."""
        window_exprs = {
            name: F.sum(amount).over(self._so_far) for name, amount in amounts.items()
        }
        carry_df = self._carry(
            df, {name: F.sum(amount) for name, amount in amounts.items()}, F.sum
        )
        return self._combine(
            df,
            window_exprs,
            carry_df,
            lambda local, offset: local + F.coalesce(offset, F.lit(0)),
        )

    def fill_forward(self, df: DataFrame, *names: str) -> DataFrame:
        """Forward-fill nulls in the named columns within each group."""
        sort_key = F.struct(*self.order)
        window_exprs = {name: _last_non_null(name).over(self._so_far) for name in names}
        last_values = {
            name: F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))
            for name in names
        }
        return self._combine(
            df, window_exprs, self._carry(df, last_values, _last_non_null), F.coalesce
        )

    def previous(self, df: DataFrame, name: str, alias: str) -> DataFrame:
        """Add the lag of a non-null column as `alias`; null in a group's first row."""
        carry_df = self._carry(
            df, {alias: F.max_by(name, F.struct(*self.order))}, _last_non_null
        )
        return self._combine(
            df, {alias: F.lag(name).over(self._in_slice)}, carry_df, F.coalesce
        )

    def following(self, df: DataFrame, name: str, alias: str) -> DataFrame:
        """Add the lead of a non-null column as `alias`; null in a group's last row."""
        carry_df = self._carry(
            df, {alias: F.min_by(name, F.struct(*self.order))}, _last_non_null, F.desc
        )
        return self._combine(
            df, {alias: F.lead(name).over(self._in_slice)}, carry_df, F.coalesce
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(*self.order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _carry(
        self,
        df: DataFrame,
        slice_aggs: Mapping[str, Column],
        cross_slice_agg: Callable[[str], Column],
        direction: Callable[[str], Column] = F.asc,
    ) -> DataFrame:
        """Compute each slice's carry-over from the preceding slices of its group, sorted by `direction`."""
        window = Window.partitionBy(*self.group).orderBy(direction(SLICE_COLUMN))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        carried = F.struct(
            *(cross_slice_agg(name).over(preceding).alias(name) for name in slice_aggs)
        )
        return (
            df.groupBy(*self.group, SLICE_COLUMN)
            .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
            .select(
                *self.group,
                SLICE_COLUMN,
                carried.alias("carried"),
                F.row_number().over(window).alias("place"),
            )
            .filter("place > 1")
            .drop("place")
        )

    def _combine(
        self,
        df: DataFrame,
        window_exprs: dict[str, Column],
        carry_df: DataFrame,
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        joined = df.withColumns(window_exprs).join(
            carry_df, [*self.group, SLICE_COLUMN], "left"
        )
        merged = {
            name: merge(F.col(name), F.col("carried")[name]) for name in window_exprs
        }
        return joined.withColumns(merged).drop("carried")


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)
