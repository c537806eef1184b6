"""Exact money aggregates.

Money columns are doubles, and double sums depend on the order rows arrive
in. Summing them as ``decimal(18, 4)`` makes totals exact to four decimal
places and identical however Spark partitions the work; they are converted
back to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    return _col(c).cast(MONEY_DECIMAL)


def exact_sum(c: str | Column) -> Column:
    """Sum exact to 4 decimals, as double; NULL when every value is NULL."""
    return F.sum(as_money(c)).cast("double")


def as_total(c: str | Column) -> Column:
    """A sum of money, which may be far larger than a single amount."""
    return _col(c).cast("decimal(28,4)")


def exact_total(c: str | Column) -> Column:
    """Sum of totals that ``exact_sum`` gave, as double."""
    return F.sum(as_total(c)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean over the non-NULL values of an exact sum, as double."""
    total = F.sum(as_money(c))
    n = F.count(_col(c))
    return F.try_divide(total, n).cast("double")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator) / den)
