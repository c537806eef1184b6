"""Top-k rows per group.

A ``row_number`` window filtered to ``<= k`` lets Spark insert a
``WindowGroupLimit`` before the shuffle: each map task forwards at most k rows
per group, so even a group as large as a whole year reaches its reducer as
k rows per map partition, never in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (a total order)."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order`` (a global top-k)."""
    return df.orderBy(*order).limit(k)
