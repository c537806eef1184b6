"""Results as a file-at-a-time stream would publish them, computed in batch.

Files arrive in delivery order (first delivery time, then name; files missing
from the delivery log last; a re-delivered file once) -- exactly the staged
``file_id`` order. Each result is the state a streaming job reaches after a
given file, computed for every file at once with running aggregates over the
file sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.functions import as_money
from retail_bi.operators.prefix import running_aggregate
from retail_bi.plans.staging import valid_lines
from retail_bi.plans.views import VIEWS_CTE


def watermarked_daily_sales(staged: DataFrame, delay_days: int = 30) -> DataFrame:
    """Daily sales by market, dropping lines that arrive behind the watermark.

    Before each file the watermark is the latest order date of all earlier
    files minus ``delay_days``; a line ordered before it (or without an order
    date) is dropped. Corrections are not merged across files.
    """
    per_file = staged.groupBy("file_id").agg(F.max("order_date").alias("file_max"))
    watermarks = running_aggregate(per_file, "file_id", "file_max", "seen_max", how="max", inclusive=False)
    watermarks = watermarks.select(
        "file_id", (F.col("seen_max") - F.expr(f"INTERVAL {int(delay_days)} DAYS")).alias("watermark")
    )
    kept = (
        valid_lines(staged)
        .join(watermarks, "file_id", "left")
        .filter(F.col("watermark").isNull() | (F.col("order_date") >= F.col("watermark")))
    )
    return kept.groupBy(F.to_date("order_date").alias("order_day"), "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(as_money("sales")).cast("double").alias("sales"),
    )


def running_market_sales_by_file(staged: DataFrame) -> DataFrame:
    """Cumulative sales per market after each file, for markets seen so far."""
    valid = valid_lines(staged)
    files = staged.select(F.col("file_id").alias("file_seq"), "file_name").distinct()
    last_file = staged.agg(F.max("file_id")).first()[0] or 0
    per_file = valid.groupBy(F.col("file_id").alias("file_seq"), "market").agg(
        F.sum(as_money("sales")).alias("file_sales")
    )
    first_seen = per_file.groupBy("market").agg(F.min("file_seq").alias("first_seq"))
    grid = first_seen.select(
        "market",
        F.explode(F.sequence(F.col("first_seq"), F.lit(int(last_file)))).alias("file_seq"),
    )
    sums = per_file.select(
        F.col("market").alias("p_market"), F.col("file_seq").alias("p_seq"), "file_sales"
    )
    cond = F.col("market").eqNullSafe(F.col("p_market")) & (F.col("file_seq") == F.col("p_seq"))
    filled = grid.join(sums, cond, "left").select(
        "market",
        "file_seq",
        F.coalesce(F.col("file_sales"), F.lit(0).cast("decimal(28,4)")).alias("file_sales"),
    )
    running = running_aggregate(filled, "file_seq", "file_sales", "cumulative", how="sum", partition=["market"])
    return running.join(files, "file_seq").select(
        F.col("file_seq").cast("int").alias("file_seq"),
        "file_name",
        "market",
        F.col("cumulative").cast("double").alias("cumulative_sales"),
    )


# --- DuckDB statements computing the same results, for tests of this module.


WATERMARKED_DAILY_SALES_SQL = f"""WITH {VIEWS_CTE},
per_file AS (SELECT file_id, max(order_date) AS file_max FROM staged GROUP BY file_id),
marks AS (SELECT file_id, max(file_max) OVER (ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 30 DAY AS watermark FROM per_file)
SELECT CAST(order_date AS DATE) AS order_day, market, count(*) AS lines,
       CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS sales
FROM valid JOIN marks USING (file_id)
WHERE watermark IS NULL OR order_date >= watermark
GROUP BY CAST(order_date AS DATE), market"""

RUNNING_MARKET_SALES_BY_FILE_SQL = f"""WITH {VIEWS_CTE},
files AS (SELECT DISTINCT file_id AS file_seq, file_name FROM staged),
per_file AS (SELECT file_id AS file_seq, market, sum(CAST(sales AS DECIMAL(18,4))) AS s FROM valid GROUP BY file_id, market),
firsts AS (SELECT market, min(file_seq) AS first_seq FROM per_file GROUP BY market),
grid AS (SELECT m.market, f.file_seq FROM firsts m JOIN files f ON f.file_seq >= m.first_seq)
SELECT CAST(g.file_seq AS INTEGER) AS file_seq, f.file_name, g.market,
       CAST(sum(coalesce(p.s, 0)) OVER (PARTITION BY g.market ORDER BY g.file_seq) AS DOUBLE) AS cumulative_sales
FROM grid g JOIN files f USING (file_seq)
LEFT JOIN per_file p ON p.market IS NOT DISTINCT FROM g.market AND p.file_seq = g.file_seq"""
