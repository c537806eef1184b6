"""Calendar expressions used by the monthly views and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_year(ts: str | Column = "order_date") -> Column:
    return F.year(_col(ts)).cast("int")


def order_month(ts: str | Column = "order_date") -> Column:
    return F.month(_col(ts)).cast("int")


def month_abbr(month: str | Column) -> Column:
    """1 -> 'Jan' ... 12 -> 'Dec' (English three-letter abbreviations)."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMM")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (calendar days)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))
