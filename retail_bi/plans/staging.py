"""Stage the typed feed: every line once, numbered in file order, with lineage.

File order is a file's first delivery time (files missing from the delivery
log come last), then its name, then the physical line number. A re-delivered
file repeats its lines identically, so lines are keyed by
``(file_name, line_no)`` and staged once.

Plan: each file's line numbers are counted in stretches of 32,768, by bits and so
with hardly any shuffle, and running totals over the stretches tell where each one
begins. In a stretch without gaps and repeated lines, which is the usual one, a
line's position follows from its number, so the wide lines stay where they are read.
Only the lines of other stretches are dealt out, one stretch at most to a group,
to be taken once each and numbered.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.config import DEFAULT_LOAD_TS
from retail_bi.operators.prefix import running_aggregate
from retail_bi.operators.sequence import frozen, with_sequence_id
from retail_bi.schemas import FEED_COLUMNS, REQUIRED_KEY_COLUMNS, STAGED_COLUMNS

#: Stretches that are sent to all tasks (some 100 bytes each). With more, Spark chooses the join.
BROADCAST_STRETCHES = 500_000

_WORD_BITS, _STRETCH_BITS = 6, 15
#: The stretch of lines without a number, after all others.
_UNNUMBERED = 1 << 60


def file_order(
    feed_files: DataFrame,
    *file_sources: DataFrame,
) -> DataFrame:
    """One row per file named in ``file_sources``, numbered in file order.

    Columns: file_name, first_delivered_at, deliveries, file_id. Files without
    a delivery-log entry have NULL ``first_delivered_at``, 0 deliveries and
    come after all logged files.
    """
    names = None
    for src in file_sources:
        part = src.select("file_name").distinct()
        names = part if names is None else names.unionByName(part)
    names = names.distinct()
    log = feed_files.groupBy("file_name").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    files = names.join(log, "file_name", "left").withColumn(
        "deliveries", F.coalesce("deliveries", F.lit(0).cast("long"))
    )
    numbered = with_sequence_id(
        files,
        [F.col("first_delivered_at").asc_nulls_last(), F.col("file_name").asc_nulls_last()],
        name="file_id",
    )
    return numbered.withColumn("file_id", F.col("file_id").cast("int"))


def _stretch(line_no: str, bits: int = _STRETCH_BITS):
    return F.coalesce(F.shiftright(line_no, bits), F.lit(_UNNUMBERED))


def line_stretches(feed_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """For every file and stretch of its line numbers, how many lines come before it in file order.

    Columns: file_name, stretch, file_id, first_line, lines_before, and ``whole``:
    whether each number from the first to the last line is there exactly once.
    """
    bit = F.expr(f"shiftleft(1L, int(coalesce(line_no & {(1 << _WORD_BITS) - 1}, 0)))")
    words = feed_rows.groupBy("file_name", F.shiftright("line_no", _WORD_BITS).alias("word")).agg(
        F.bit_or(bit).alias("bits"),
        F.count(F.lit(1)).alias("rows"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    stretches = frozen(
        words.groupBy("file_name", _stretch("word", _STRETCH_BITS - _WORD_BITS).alias("stretch")).agg(
            F.sum(F.bit_count("bits")).alias("lines"),
            F.sum("rows").alias("rows"),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
    )
    files = file_order(feed_files, stretches).select("file_name", "file_id")
    placed = with_sequence_id(stretches.join(files, "file_name"), ["file_id", "stretch"], name="place")
    counted = running_aggregate(placed, "place", "lines", "lines_before", inclusive=False)
    whole = (F.col("rows") == F.col("lines")) & (F.col("last_line") - F.col("first_line") + 1 == F.col("lines"))
    return frozen(
        counted.select(
            "file_name",
            "stretch",
            "file_id",
            "first_line",
            F.coalesce("lines_before", F.lit(0)).alias("lines_before"),
            F.coalesce(whole, F.lit(False)).alias("whole"),
        )
    )


def stage_feed(
    feed_rows: DataFrame,
    feed_files: DataFrame,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """The staging table: one row per distinct (file_name, line_no).

    ``id`` is the 1-based position in file order, ``file_id`` the file's rank
    in file order, ``insert_date`` the load timestamp. Values are kept exactly
    as delivered; rows with NULL keys are staged too.
    """
    stretches = line_stretches(feed_rows, feed_files)
    if stretches.count() <= BROADCAST_STRETCHES:
        stretches = F.broadcast(stretches)
    lines = feed_rows.withColumn("stretch", _stretch("line_no")).join(stretches, ["file_name", "stretch"])
    in_place = lines.filter("whole").withColumn("position", F.col("line_no") - F.col("first_line") + 1)
    # Grouped by stretch before and after copies are dropped, so that lines move once.
    once = lines.filter("NOT whole").repartition("file_name", "stretch").dropDuplicates(["file_name", "stretch", "line_no"])
    in_stretch = Window.partitionBy("file_name", "stretch").orderBy(F.col("line_no").asc_nulls_last())
    numbered = in_place.unionByName(once.withColumn("position", F.row_number().over(in_stretch).cast("long")))
    return numbered.withColumn("id", F.col("lines_before") + F.col("position")).select(
        *[
            F.col(c).alias("priority") if c == "order_priority" else F.col(c)
            for c in ["id", "file_name", "line_no"] + FEED_COLUMNS + ["file_id"]
        ],
        F.lit(load_ts).cast("timestamp_ntz").alias("insert_date"),
    ).select(*STAGED_COLUMNS)


def valid_lines(staged: DataFrame) -> DataFrame:
    """Staged lines carrying every required key column (the loadable lines)."""
    cond = None
    for c in REQUIRED_KEY_COLUMNS:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return staged.filter(cond)


# --- DuckDB statements computing the same staging, for tests of this module.

LOAD_TS_SQL = "TIMESTAMP '2015-02-01 00:00:00'"

STAGED_LINES_CTE = f"""
file_log AS (
    SELECT file_name, min(delivered_at) AS first_delivered_at, count(*) AS deliveries
    FROM feed_files GROUP BY file_name
),
staged_files AS (
    SELECT f.file_name,
           CAST(row_number() OVER (ORDER BY l.first_delivered_at ASC NULLS LAST, f.file_name) AS INTEGER) AS file_id
    FROM (SELECT DISTINCT file_name FROM feed_rows) f
    LEFT JOIN file_log l USING (file_name)
),
distinct_lines AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM feed_rows
),
staged AS (
    SELECT CAST(row_number() OVER (ORDER BY s.file_id, d.line_no) AS BIGINT) AS id,
           d.file_name, d.line_no, d.category, d.city, d.country, d.customer_id,
           d.customer_name, d.discount, d.market, d.record_count, d.order_date,
           d.order_id, d.order_priority AS priority, d.product_id, d.product_name,
           d.profit, d.quantity, d.region, d.row_id, d.sales, d.segment, d.ship_date,
           d.ship_mode, d.ship_cost, d.state, d.subcategory, d.year, d.market2,
           d.weeknum, s.file_id, {LOAD_TS_SQL} AS insert_date
    FROM distinct_lines d JOIN staged_files s USING (file_name)
),
valid AS (
    SELECT * FROM staged
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
      AND product_id IS NOT NULL AND product_name IS NOT NULL
)"""

STAGE_FEED_SQL = f"WITH {STAGED_LINES_CTE}\nSELECT * FROM staged"
