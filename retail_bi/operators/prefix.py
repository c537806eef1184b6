"""Running totals over a dense sequence without a single-task window.

A window ordered over a whole sequence (every delivered file, say) with no
partition key runs in one task. Here the sequence is cut into fixed-size
blocks: running values inside each block come from a window partitioned by
block, and each block's starting offset from a running value over the block
totals, a table ``block_size`` times smaller.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max}


def running_aggregate(
    df: DataFrame,
    seq: str,
    value: str,
    out: str,
    how: str = "sum",
    partition: list[str] = (),
    inclusive: bool = True,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``out``: the running ``how`` (sum or max) of ``value`` over rows
    ordered by ``seq`` within ``partition``; ``inclusive=False`` excludes
    the current row. ``seq`` must be unique within a partition."""
    agg = _AGGS[how]
    partition = list(partition)
    blocked = df.withColumn("__block", F.floor(F.col(seq) / block_size))
    upper = Window.currentRow if inclusive else -1
    inner = blocked.withColumn(
        "__inner",
        agg(value).over(
            Window.partitionBy(*partition, "__block").orderBy(seq).rowsBetween(Window.unboundedPreceding, upper)
        ),
    )
    totals = blocked.groupBy(*partition, "__block").agg(agg(value).alias("__total"))
    offsets = totals.withColumn(
        "__offset",
        agg("__total").over(
            Window.partitionBy(*partition).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("__total")
    # A null partition value is a partition like any other.
    keys = [*partition, "__block"]
    offsets = offsets.withColumnsRenamed({c: f"__of_{c}" for c in keys})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in keys))
    joined = inner.join(offsets, same, "left").drop(*(f"__of_{c}" for c in keys))
    if how == "sum":
        combined = F.when(
            F.col("__inner").isNull() & F.col("__offset").isNull(), F.lit(None)
        ).otherwise(F.coalesce("__inner", F.lit(0)) + F.coalesce("__offset", F.lit(0)))
    else:
        combined = F.greatest("__inner", "__offset")
    return joined.withColumn(out, combined).drop("__block", "__inner", "__offset")
