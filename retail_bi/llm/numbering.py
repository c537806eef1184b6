"""Gapless positions within each value of a key, however common the value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.config import configure_session

_PART, _ROW, _BEFORE = "__part", "__row", "__rows_before"


def number_within(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of each value of ``key``.

    Each partition numbers its own rows and starts where the partitions before
    it end, so no task ever holds all rows of a common key. The rows are
    checkpointed first, which pins them to their partitions; pass narrow rows.
    ``key`` must not be null.
    """
    configure_session(df.sparkSession)
    tagged = (
        df.withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint()
    )
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        tagged.groupBy(key, _PART)
        .count()
        .select(key, _PART, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(_BEFORE))
    )
    position = F.row_number().over(Window.partitionBy(key, _PART).orderBy(_ROW)) - 1
    return (
        tagged.withColumn(name, position)
        .join(starts, [key, _PART])
        .withColumn(name, F.col(name) + F.col(_BEFORE))
        .drop(_PART, _ROW, _BEFORE)
    )
