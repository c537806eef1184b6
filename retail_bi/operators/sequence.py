"""Dense 1-based positions of rows in a total order, computed in parallel.

A ``row_number()`` window without ``PARTITION BY`` moves the whole table into
one task. Instead the rows are range-partitioned and sorted on the order
columns, tagged with their partition and their index inside it, and frozen
in Parquet files below the scratch folder (range bounds are sampled, so a
recomputation could split the rows differently; a checkpoint would do, but takes
several times the room). Only the per-partition row counts -- one row per
partition, a size bounded by the partition count -- are gathered to turn the
tags into global positions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.config import scratch_root

_PID = "__seq_pid"
_MID = "__seq_mid"


def _as_sort_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_sequence_id(
    df: DataFrame,
    order: list[str | Column],
    name: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (ties in arbitrary order).

    ``order`` holds column names (ascending, NULLs last) or sort expressions.
    The result is written out, so the numbers are stable for every later use.
    """
    sort_cols = _as_sort_columns(order)
    if num_partitions is None:
        ranged = df.repartitionByRange(*sort_cols)
    else:
        ranged = df.repartitionByRange(num_partitions, *sort_cols)
    tagged = (
        ranged.sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return _apply_offsets(frozen(tagged), name, start)


def frozen(df: DataFrame) -> DataFrame:
    """The rows as written below the scratch folder, the same for every later use."""
    path = f"{scratch_root(df.sparkSession)}/sequence-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _apply_offsets(tagged: DataFrame, name: str, start: int, group_name: str | None = None) -> DataFrame:
    # One row per partition: a bounded table, safe to broadcast.
    counts = tagged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("__seq_n"), F.max(group_name or F.lit(0)).alias("__seq_groups")
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__seq_n").over(before), F.lit(0)).alias("__seq_offset"),
        F.coalesce(F.sum("__seq_groups").over(before), F.lit(0)).alias("__seq_group_offset"),
    )
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("__seq_offset") + local_index + F.lit(start)).cast("long")
    )
    if group_name:
        numbered = numbered.withColumn(group_name, F.col(group_name) + F.col("__seq_group_offset"))
    return numbered.drop(_PID, _MID, "__seq_offset", "__seq_group_offset")


def with_group_sequence_ids(ranged: DataFrame, group: list[str], order: list[str], name: str, group_name: str) -> DataFrame:
    """Add ``name``, the row's position by ``group`` and ``order``, and ``group_name``, its group's position.

    ``ranged`` is range-partitioned on ``group``, whose columns hold no NULL; its rows stay where they are.
    """
    first = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) == 1
    marked = ranged.withColumn(group_name, first.cast("long")).sortWithinPartitions(*group, *order)
    tagged = (
        marked.mapInArrow(_running_total(group_name), marked.schema)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return _apply_offsets(frozen(tagged), name, 1, group_name)


def _running_total(column: str):
    """Replace ``column`` by its total from the partition's first row on; a window would gather partitions anew."""

    def add_up(batches):
        import pyarrow.compute as pc

        total = 0
        for batch in batches:
            if batch.num_rows:
                at = batch.schema.get_field_index(column)
                totals = pc.add(pc.cumulative_sum(batch.column(at)), total)
                total = totals[-1].as_py()
                yield batch.set_column(at, batch.schema.field(at), totals)

    return add_up


def with_partition_sequence_id(df: DataFrame, name: str = "id", start: int = 1) -> DataFrame:
    """Distinct consecutive numbers in the frame's current row order.

    Same technique without the sort, for surrogates whose assignment is free.
    """
    tagged = (
        df.withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return _apply_offsets(frozen(tagged), name, start)
