"""Data-quality jobs: constraint checks on staged and loaded tables, and
checks of the file deliveries themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_bi.operators.constraints import (
    duplicate_keys,
    foreign_key_orphans,
    null_counts,
    width_violations,
)
from retail_bi.schemas import FOREIGN_KEYS, REQUIRED_COLUMNS, TEXT_WIDTHS, UNIQUE_KEYS


def staged_width_violations(staged: DataFrame) -> DataFrame:
    """(staged line, column) pairs whose text exceeds the declared width."""
    return width_violations(staged, TEXT_WIDTHS, "id")


def not_null_violations(staged: DataFrame) -> DataFrame:
    """Missing required values per target column, zero counts included."""
    columns = sorted({c for _, c in REQUIRED_COLUMNS})
    counts = null_counts(staged, columns)
    wanted = staged.sparkSession.createDataFrame(REQUIRED_COLUMNS, "table_name string, column_name string")
    # A handful of rows on each side: the join runs as a broadcast.
    return wanted.join(F.broadcast(counts), "column_name").select(
        "table_name", "column_name", F.col("nulls").cast("long").alias("nulls")
    )


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with the number of offending rows.

    Required columns and widths of a table are counted in one scan; a key's
    offending rows are the copies in groups of two or more.
    """
    parts: list[DataFrame] = []
    report = lambda table, name, kind, violations: F.struct(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("constraint_name"),
        F.lit(kind).alias("kind"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    )
    for table, df in tables.items():
        checks = [
            report(table, f"not_null({column})", "not_null", F.count_if(F.col(column).isNull()))
            for owner, column in REQUIRED_COLUMNS
            if owner == table
        ] + [
            report(table, f"width({column}<={width})", "width", F.count_if(F.length(column) > width))
            for column, width in TEXT_WIDTHS.items()
            if column in df.columns
        ]
        if checks:
            parts.append(df.agg(F.array(*checks).alias("checks")).select(F.inline("checks")))
        for keys in UNIQUE_KEYS[table]:
            copies = duplicate_keys(df, keys)
            parts.append(copies.agg(report(table, f"unique({','.join(keys)})", "unique", F.sum("copies")).alias("r")).select("r.*"))
    for child, column, parent, pcol in FOREIGN_KEYS:
        orphans = foreign_key_orphans(tables[child], column, tables[parent], pcol)
        name = f"foreign_key({column}->{parent})"
        parts.append(orphans.agg(report(child, name, "foreign_key", F.count(F.lit(1))).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def unregistered_file_rows(feed_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Files with lines but no entry in the delivery log."""
    logged = feed_files.select("file_name").distinct()
    return (
        feed_rows.join(logged, "file_name", "left_anti")
        .groupBy("file_name")
        .agg(
            F.count_distinct("line_no").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )


def first_delivery(feed_files: DataFrame) -> DataFrame:
    """Per file, its earliest delivery entry (ties: the smallest window)."""
    first = F.min(
        F.struct(
            "delivered_at",
            "window_start",
            "window_end",
            "declared_rows",
            "sender",
        )
    )
    return feed_files.groupBy("file_name").agg(
        first.alias("f"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "file_name",
        F.col("f.delivered_at").alias("first_delivered_at"),
        F.col("f.window_start").alias("window_start"),
        F.col("f.window_end").alias("window_end"),
        F.col("f.declared_rows").alias("declared_rows"),
        "deliveries",
    )


def late_order_lines(feed_rows: DataFrame, feed_files: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per logged file: lines, lines ordered more than ``grace_days`` before
    the file's window, and the largest such gap in days."""
    lines = feed_rows.select("file_name", "line_no", "order_date").dropDuplicates(["file_name", "line_no"])
    windows = first_delivery(feed_files).select("file_name", "window_start")
    days = F.datediff(F.col("window_start"), F.to_date("order_date"))
    late = days > grace_days
    return (
        lines.join(windows, "file_name")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
            F.max(F.when(late, days)).cast("int").alias("max_days_late"),
        )
    )


def file_line_counts(feed_rows: DataFrame, feed_text: DataFrame) -> DataFrame:
    """Distinct data lines per file, from typed rows or from raw text."""
    typed = feed_rows.groupBy("file_name").agg(F.count_distinct("line_no").alias("typed_lines"))
    text = (
        feed_text.groupBy("file_name")
        # A file with only a header has 0 data lines.
        .agg(F.count_distinct(F.when((F.col("line_no") != 1) & (F.col("line") != ""), F.col("line_no"))).alias("text_lines"))
    )
    return typed.join(text, "file_name", "full").select(
        "file_name", F.coalesce("typed_lines", "text_lines").alias("actual_rows")
    )


def file_delivery_check(feed_files: DataFrame, feed_rows: DataFrame, feed_text: DataFrame) -> DataFrame:
    """Per file: deliveries, declared against actual lines, out-of-order
    arrival and whether the delivery log knows it."""
    counts = file_line_counts(feed_rows, feed_text)
    first = first_delivery(feed_files)
    # Latest first delivery among files whose window starts strictly earlier,
    # computed over distinct window starts (dates: a bounded set).
    by_start = first.groupBy("window_start").agg(F.max("first_delivered_at").alias("latest_at_start"))
    earlier = by_start.withColumn(
        "latest_before",
        F.max("latest_at_start").over(
            Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("window_start", "latest_before")
    flagged = first.join(F.broadcast(earlier), "window_start", "left").withColumn(
        "out_of_order",
        F.coalesce(F.col("first_delivered_at") < F.col("latest_before"), F.lit(False)),
    )
    return (
        counts.join(flagged, "file_name", "full")
        .select(
            "file_name",
            F.coalesce("deliveries", F.lit(0).cast("long")).alias("deliveries"),
            F.col("actual_rows").cast("long").alias("actual_rows"),
            F.col("declared_rows").cast("long").alias("declared_rows"),
            (F.col("declared_rows") == F.col("actual_rows")).alias("count_ok"),
            F.coalesce("out_of_order", F.lit(False)).alias("out_of_order"),
            F.col("deliveries").isNotNull().alias("logged"),
        )
    )


def daily_delivery_volume(feed_files: DataFrame, feed_rows: DataFrame, feed_text: DataFrame) -> DataFrame:
    """Deliveries, re-deliveries and lines received per day and sender."""
    counts = file_line_counts(feed_rows, feed_text)
    order = Window.partitionBy("file_name").orderBy("delivered_at", "sender")
    entries = feed_files.withColumn("__n", F.row_number().over(order))
    return (
        entries.join(counts, "file_name", "left")
        .groupBy(F.to_date("delivered_at").alias("delivery_day"), "sender")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("__n") > 1).alias("redeliveries"),
            F.coalesce(F.sum("actual_rows"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def file_delivery_history(feed_files: DataFrame, feed_rows: DataFrame, feed_text: DataFrame) -> DataFrame:
    """Every delivery with its file's actual data lines, and whether the file had come before."""
    text = feed_text.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    counts = (
        feed_rows.select("file_name", "line_no")
        .unionByName(text.select("file_name", "line_no"))
        .groupBy("file_name")
        .agg(F.count_distinct("line_no").alias("lines"))
    )
    first = feed_files.groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))
    return (
        feed_files.join(first, "file_name")
        .join(counts, "file_name", "left")
        .withColumn("actual_rows", F.coalesce("lines", F.lit(0).cast("long")))
        .select(
            *feed_files.columns,
            "actual_rows",
            (F.col("declared_rows") == F.col("actual_rows")).alias("count_ok"),
            (F.col("delivered_at") > F.col("first_delivered_at")).alias("redelivery"),
        )
    )


# --- DuckDB statements computing the same checks, for tests of this module.

FILE_DELIVERY_HISTORY_SQL = """WITH lines AS (
    SELECT file_name, line_no FROM feed_rows
    UNION SELECT file_name, line_no FROM feed_text WHERE line_no <> 1 AND line <> ''
), counts AS (SELECT file_name, count(*) AS n FROM lines GROUP BY file_name)
SELECT f.file_name, f.sender, f.delivered_at, f.declared_rows, f.window_start, f.window_end,
       coalesce(n, 0) AS actual_rows, f.declared_rows = coalesce(n, 0) AS count_ok,
       f.delivered_at > min(f.delivered_at) OVER (PARTITION BY f.file_name) AS redelivery
FROM feed_files f LEFT JOIN counts USING (file_name)"""

UNREGISTERED_FILE_ROWS_SQL = """SELECT file_name, count(DISTINCT line_no) AS lines,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM feed_rows WHERE file_name NOT IN (SELECT file_name FROM feed_files)
GROUP BY file_name"""

LATE_ORDER_LINES_SQL = """WITH first_entry AS (
    SELECT file_name, arg_min(window_start, delivered_at) AS window_start FROM feed_files GROUP BY file_name
), lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, order_date FROM feed_rows)
SELECT l.file_name, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', CAST(l.order_date AS DATE), f.window_start) > 7) AS late_lines,
       CAST(max(date_diff('day', CAST(l.order_date AS DATE), f.window_start))
            FILTER (WHERE date_diff('day', CAST(l.order_date AS DATE), f.window_start) > 7) AS INTEGER) AS max_days_late
FROM lines l JOIN first_entry f USING (file_name)
GROUP BY l.file_name"""
