"""Take the files of a faulty sender back out of the loaded tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import DEFAULT_LOAD_TS
from retail_bi.plans.load import WAREHOUSE_CTE
from retail_bi.plans.upserts import TABLES, winning_rows
from retail_bi.plans.warehouse import check_tables
from retail_bi.schemas import LINE_KEY


def without_files(tables: dict[str, DataFrame], valid: DataFrame, withdrawn: DataFrame) -> dict[str, DataFrame]:
    """The tables as the remaining files give them; surrogates and ids keep their numbers.

    Only rows that came from a ``withdrawn`` file (column ``file_id``) are sought
    again among the remaining lines: any other row has won against these already.
    """
    gone = withdrawn.select("file_id")
    remaining = valid.join(gone, "file_id", "left_anti")
    result = {}
    for name, table in TABLES.items():
        rows, source = tables[name], ["file_id", "insert_date"]
        lost = rows.join(gone, "file_id", "left_semi")
        candidates = remaining.join(lost.select(*table.keys), table.keys, "left_semi")
        older = winning_rows(candidates, table._replace(values=[*table.values, *source]))
        restored = lost.drop(*table.values, *source, "record_id").join(older, table.keys)
        result[name] = rows.join(gone, "file_id", "left_anti").unionByName(restored.select(*rows.columns))
    return result


def withdraw_sender_files(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    valid: DataFrame,
    registry: DataFrame,
    files: DataFrame,
    sender: str,
    folder: str,
    withdrawn_at: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Write the tables without the sender's files under ``folder``, and list the order lines concerned.

    A file is withdrawn if the sender delivered it at least once. ``registry`` (one
    row per loaded file) is written beside the tables with the time of withdrawal.
    A line is ``restored`` to its value in a remaining file, or else ``removed``.
    """
    sent = files.filter(F.col("sender") == sender).select("file_name").distinct()
    marked = registry.join(sent.withColumn("withdrawn_at", F.lit(withdrawn_at).cast("timestamp_ntz")), "file_name", "left")
    marked.write.mode("overwrite").parquet(f"{folder}/files")
    withdrawn = spark.read.parquet(f"{folder}/files").filter(F.col("withdrawn_at").isNotNull()).select("file_id", "file_name")
    written = {}
    for name, rows in without_files(tables, valid, withdrawn).items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    failures = check_tables(written)
    if failures:
        raise RuntimeError(f"checks failed after the withdrawal: {failures}")
    after = written["orders_products"].select("id", F.col("sale_amt").alias("sales_after"), F.lit("restored").alias("outcome"))
    return (
        tables["orders_products"]
        .join(withdrawn, "file_id")
        .join(after, "id", "left")
        .select(*LINE_KEY, "file_name", F.coalesce("outcome", F.lit("removed")).alias("outcome"), F.col("sale_amt").alias("sales_before"), "sales_after")
    )


# --- DuckDB statement computing the same list, for tests of this module.

WITHDRAWN_LINES_SQL = f"""WITH {WAREHOUSE_CTE},
withdrawn AS (SELECT DISTINCT file_name FROM feed_files WHERE sender = 'store-pos'),
remaining AS (
    SELECT order_id, customer_id, order_date, product_id, product_name,
           arg_max({{'s': sales}}, (row_id IS NULL, coalesce(row_id, 0), id)).s AS sales
    FROM valid WHERE file_name NOT IN (SELECT file_name FROM withdrawn) GROUP BY ALL
)
SELECT l.order_id, l.customer_id, l.order_date, l.product_id, l.product_name, l.file_name,
       CASE WHEN r.order_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       l.sales AS sales_before, r.sales AS sales_after
FROM lines_ranked l JOIN withdrawn USING (file_name)
LEFT JOIN remaining r USING (order_id, customer_id, order_date, product_id, product_name)
WHERE l.rn = 1"""
