"""Expressions for monetary amounts. Sums stay decimal; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
