"""Read delivered text files as numbered lines.

Spark reads a large file in splits, by several tasks and in no fixed order. The
lines of a split are numbered by the task that reads them; where a split begins
in its file is known, so the lines of the splits before it only have to be
counted. The counts are one row for each split; no file passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_bi.config import scratch_root


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path`` (a file, folder or pattern): file_name, line_no and line.

    ``file_name`` is the name without its folder, ``line_no`` the physical line
    from 1, the header included. Lines end with a line feed, with or without a
    carriage return before it. Empty files have no lines.
    """
    scratch_root(spark)
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("tag"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .checkpoint()  # settles the tags
    )
    splits = lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("lines"), F.min("tag").alias("first_tag"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", "first_tag", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(starts, ["file", "split"]).select(
        "file_name", (F.col("before") + F.col("tag") - F.col("first_tag") + 1).alias("line_no"), "line"
    )
