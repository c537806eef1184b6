"""Small tables that are looked up from much larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.operators.sequence import frozen

#: Rows that are sent to all tasks at most.
BROADCAST_ROWS = 500_000


def lookup(df: DataFrame) -> DataFrame:
    """``df`` written out and counted, to be sent to all tasks if it has few rows.

    The rows that look it up then stay where they are. Spark judges a table by the
    files that it comes from, which can be far larger. With more rows, it chooses the join.
    """
    kept = frozen(df)
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
