"""Shards of nearly equal size that never split a group of equal texts.

Texts are put in the order of a hash, which keeps equal texts together, and the
order is cut into as many contiguous ranges as there are shards. The largest
shard is as small as such cuts allow: a binary search finds the smallest
capacity for which filling shards one after the other needs no further shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.llm.numbering import number_within
from retail_bi.sources.tables import read_table

#: Stretches of the hash order whose sizes are known to the search. All equal
#: texts lie in one, so it is never cut, and this many bound the driver's work.
CELLS = 1 << 16


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """First positions of shards 1, 2, ... that minimise the largest sum of contiguous ``sizes``."""
    upto = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])

    def cuts(capacity: int) -> list[int]:
        """Where each shard ends if it takes all it can hold."""
        ends, end = [], 0
        for _ in range(shards):
            end = int(np.searchsorted(upto, upto[end] + capacity, side="right")) - 1
            ends.append(end)
        return ends

    low, high = max([0, *sizes]), int(upto[-1])
    while low < high:
        middle = (low + high) // 2
        if cuts(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return cuts(high)[:-1]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int = 8, text_col: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), balanced by the bytes of the texts.

    Equal texts share a shard; null and empty texts count as equal. A group that
    is larger than a shard's even share makes its shard as large as the group.
    With fewer distinct texts than shards, some shards stay empty. The rows are
    not moved: the shard follows from the row's own text.
    """
    cell = F.pmod(F.xxhash64(F.coalesce(text_col, F.lit(""))), F.lit(CELLS))
    sizes = (
        docs.groupBy(cell.alias("cell")).agg(F.sum(text_bytes(F.col(text_col))).alias("size")).orderBy("cell").collect()
    )
    starts = [sizes[at].cell for at in smallest_capacity_cuts([x.size for x in sizes], shards) if at < len(sizes)]
    return docs.withColumn("shard", sum(((cell >= start).cast("int") for start in starts), F.lit(0)))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, in eight shards of nearly equal bytes."""
    rows = shard_documents(read_table(spark, sf_dir, "documents"), 8).select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return number_within(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )
