"""Bring files that were delivered only as text into the warehouse.

Lines are ordered by their file's place in file order and their number in it, so
a text file delivered before a typed one also counts as the earlier of the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import DEFAULT_LOAD_TS
from retail_bi.operators.lookup import lookup
from retail_bi.plans.incremental import quarantine_reasons, register_files
from retail_bi.plans.staging import file_order, stage_feed, valid_lines
from retail_bi.plans.upserts import merge_batch
from retail_bi.schemas import LINE_KEY, LINE_MEASURES
from retail_bi.sources.raw_text import parse_lines

_LINE_BITS = 32


def _in_file_order(lines: DataFrame, order: DataFrame) -> DataFrame:
    """Distinct lines with an id that grows in file order."""
    position = F.shiftleft(F.col("file_id").cast("long"), _LINE_BITS) + F.col("line_no")
    return lines.join(lookup(order.select("file_name", "file_id")), "file_name").withColumn("id", position)


def typed_lines(rows: DataFrame, files: DataFrame, order: DataFrame) -> DataFrame:
    """The valid typed lines once each, as staging takes them: files without copies stay where they are."""
    staged = stage_feed(rows, files).drop("id", "file_id", "insert_date")
    return valid_lines(_in_file_order(staged, order))


def load_text_deliveries(
    spark: SparkSession,
    rows: DataFrame,
    files: DataFrame,
    text: DataFrame,
    folder: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Merge the lines of text files into the tables of the typed feed; returns all order lines with their origin.

    ``text`` holds file_name, line_no and line, as ``delivered_lines`` reads them.
    A file with typed rows is loaded from these and its text ignored. Writes below
    ``folder``: ``feed_errors`` (lines that don't parse or miss a key, with the
    reasons), ``files`` (the registry), ``loaded`` (the four tables of the typed
    feed) and ``merged`` (the same with the text files, known surrogates kept).
    """
    text = text.join(rows.select("file_name").distinct(), "file_name", "left_anti")
    order = file_order(files, rows, text)

    parsed = parse_lines(text)
    reasons = F.when(F.col("ok"), quarantine_reasons(parsed)).otherwise(F.array("error"))
    parsed.withColumn("reasons", reasons).write.parquet(f"{folder}/text_lines")
    parsed = spark.read.parquet(f"{folder}/text_lines")
    parsed.filter(F.size("reasons") > 0).select("file_name", "line_no", "reasons").write.parquet(f"{folder}/feed_errors")

    typed_lines(rows, files, order).write.parquet(f"{folder}/typed_lines")
    merge_batch(spark, spark.read.parquet(f"{folder}/typed_lines"), None, f"{folder}/loaded", load_ts)
    once = parsed.filter(F.size("reasons") == 0).dropDuplicates(["file_name", "line_no"])
    new = _in_file_order(once.withColumnRenamed("order_priority", "priority"), order)
    merged = merge_batch(spark, new, f"{folder}/loaded", f"{folder}/merged", load_ts)

    for known in (rows, text):
        register_files(spark, order.join(known.select("file_name").distinct(), "file_name", "left_semi"), f"{folder}/files", load_ts)

    lines = merged["orders_products"].withColumn("file_id", F.shiftright("record_id", _LINE_BITS).cast("int"))
    line_no = F.col("record_id").bitwiseAND(F.lit((1 << _LINE_BITS) - 1)).alias("line_no")
    return lines.join(order.select("file_id", "file_name"), "file_id").select(*LINE_KEY, "file_name", line_no, *LINE_MEASURES)
