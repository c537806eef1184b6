"""Take erased customers out of the delivered files, so that no later load brings them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.operators.lookup import lookup


def _unquoted(column: str):
    return F.replace(F.col(column), F.lit('"'), F.lit(""))


def rows_of_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The file and line numbers of typed rows that belong to one of ``customers``."""
    return rows.join(customers, "customer_id", "left_semi").select("file_name", "line_no")


def lines_naming_customers(text: DataFrame, customers: DataFrame) -> DataFrame:
    """The file and line numbers of raw lines, headers apart, with a customer's id between two tabs.

    Double quotes don't count, and the line needn't parse.
    """
    ids = customers.select(_unquoted("customer_id").alias("piece")).distinct()
    pieces = F.explode(F.array_distinct(F.split(_unquoted("line"), "\t")))
    data = text.filter(F.col("line_no") != 1).select("file_name", "line_no", pieces.alias("piece"))
    return data.join(ids, "piece", "left_semi").select("file_name", "line_no")


def without_customers(table: DataFrame, customers: DataFrame, typed: bool) -> DataFrame:
    """The table without the lines of ``customers``; lines stay where they are if few are looked up.

    Typed rows hold the customer's id themselves. Of raw lines, those found are taken out.
    """
    if typed:
        return table.join(customers, "customer_id", "left_anti").select(*table.columns)
    return table.join(lookup(lines_naming_customers(table, customers)), ["file_name", "line_no"], "left_anti")


def scrub_erased_customers(
    spark: SparkSession, typed: dict[str, DataFrame], raw: dict[str, DataFrame], requests: DataFrame, folder: str
) -> DataFrame:
    """Write the tables without the lines of erased customers under ``folder``, and count them by file.

    Fails if a written table still names an erased customer. An empty or missing id
    in ``requests`` names nobody.
    """
    erased = lookup(requests.select("customer_id").filter(_unquoted("customer_id") != "").distinct())
    reports = []
    for name, table in (typed | raw).items():
        find, path = rows_of_customers if name in typed else lines_naming_customers, f"{folder}/{name}.parquet"
        without_customers(table, erased, name in typed).write.mode("overwrite").parquet(path)
        kept = spark.read.parquet(path)
        if not find(kept, erased).isEmpty():
            raise RuntimeError(f"{name} still names an erased customer")
        after = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
        before = table.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_before"))
        left = F.coalesce("kept", F.lit(0).cast("long"))
        reports.append(
            before.join(after, "file_name", "left").select(
                F.lit(name).alias("table_name"), "file_name", "lines_before", (F.col("lines_before") - left).alias("lines_deleted"), left.alias("lines_after")
            )
        )
    return reduce(DataFrame.unionByName, reports)


# --- DuckDB statement computing the same counts, for tests of this module.

_PIECES = """string_split(replace(line, '"', ''), chr(9))"""
SCRUBBED_FILES_SQL = f"""WITH erased AS (
    SELECT DISTINCT customer_id FROM erasure_requests WHERE replace(customer_id, '"', '') <> ''
),
ids AS (SELECT list(replace(customer_id, '"', '')) AS ids FROM erased),
every AS (
    SELECT 'feed_rows' AS table_name, file_name, customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM erased) AS gone FROM feed_rows
    UNION ALL SELECT 'feed_text', file_name, line_no <> 1 AND coalesce(list_has_any({_PIECES}, ids), false) FROM feed_text, ids
    UNION ALL SELECT 'feed_archive', file_name, line_no <> 1 AND coalesce(list_has_any({_PIECES}, ids), false) FROM feed_archive, ids
)
SELECT table_name, file_name, count(*) AS lines_before, count(*) FILTER (WHERE gone) AS lines_deleted,
       count(*) FILTER (WHERE NOT gone) AS lines_after
FROM every GROUP BY table_name, file_name"""
