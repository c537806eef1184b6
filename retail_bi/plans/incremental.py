"""Keep a registry of loaded files, and set lines that miss a key aside."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import DEFAULT_LOAD_TS, path_exists, scratch_root
from retail_bi.operators.sequence import with_sequence_id
from retail_bi.schemas import REQUIRED_KEY_COLUMNS

# --- file registry


def register_files(
    spark: SparkSession,
    files: DataFrame,
    registry: str,
    load_ts: _dt.datetime = DEFAULT_LOAD_TS,
) -> DataFrame:
    """Append files not yet in the registry; return the whole registry.

    ``files`` is a file-order table (``staging.file_order``). New files get
    ids after the registry's largest, in file order; registered files keep
    theirs, so registering the same files again adds nothing.
    """
    schema = (
        "file_id int, file_name string, stage_table_name string, "
        "first_delivered_at timestamp_ntz, deliveries bigint, load_date timestamp_ntz"
    )
    existing = spark.read.schema(schema).parquet(registry) if path_exists(spark, registry) else spark.createDataFrame([], schema)
    new = files.join(existing.select("file_name"), "file_name", "left_anti")
    if new.limit(1).count():
        top = existing.agg(F.max("file_id")).first()[0] or 0
        numbered = with_sequence_id(
            new.drop("file_id"),
            [F.col("first_delivered_at").asc_nulls_last(), F.col("file_name").asc()],
            name="file_id",
            start=int(top) + 1,
        )
        numbered.select(
            F.col("file_id").cast("int"),
            "file_name",
            F.lit("stg_orders").alias("stage_table_name"),
            "first_delivered_at",
            F.col("deliveries").cast("long"),
            F.lit(load_ts).cast("timestamp_ntz").alias("load_date"),
        ).write.mode("append").parquet(registry)
    return spark.read.schema(schema).parquet(registry)


# --- quarantine


def quarantine_reasons(df: DataFrame, required: list[str] = REQUIRED_KEY_COLUMNS) -> F.Column:
    """'missing <column>' for each NULL required column, in order."""
    reasons = F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required])
    return F.filter(reasons, lambda r: r.isNotNull())


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """The lines that miss a required key column, with every reason."""
    return (
        lines.withColumn("reasons", quarantine_reasons(lines))
        .filter(F.size("reasons") > 0)
        .select("file_name", "line_no", "order_id", "customer_id", "product_id", "reasons")
    )


def write_quarantine(spark: SparkSession, feed_rows: DataFrame, folder: str) -> DataFrame:
    """Write the error table under ``folder`` and return it."""
    errors = incomplete_lines(feed_rows.dropDuplicates(["file_name", "line_no"]))
    path = f"{folder}/feed_errors"
    errors.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def new_run_folder(spark: SparkSession, kind: str) -> str:
    return f"{scratch_root(spark)}/retail_bi/{kind}/{uuid.uuid4().hex}"


# --- DuckDB statements computing the same results, for tests of this module.

REGISTER_FILES_SQL = """WITH log AS (
    SELECT file_name, min(delivered_at) AS first_delivered_at, count(*) AS deliveries
    FROM feed_files GROUP BY file_name
), names AS (SELECT file_name FROM feed_rows UNION SELECT file_name FROM feed_text)
SELECT CAST(row_number() OVER (ORDER BY l.first_delivered_at ASC NULLS LAST, n.file_name) AS INTEGER) AS file_id,
       n.file_name, 'stg_orders' AS stage_table_name, l.first_delivered_at,
       CAST(coalesce(l.deliveries, 0) AS BIGINT) AS deliveries,
       TIMESTAMP '2015-02-01 00:00:00' AS load_date
FROM names n LEFT JOIN log l USING (file_name)"""

QUARANTINE_FEED_ROWS_SQL = """SELECT file_name, line_no, order_id, customer_id, product_id,
       list_filter([CASE WHEN order_id IS NULL THEN 'missing order_id' END,
                    CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
                    CASE WHEN order_date IS NULL THEN 'missing order_date' END,
                    CASE WHEN product_id IS NULL THEN 'missing product_id' END,
                    CASE WHEN product_name IS NULL THEN 'missing product_name' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM feed_rows)
WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
   OR product_id IS NULL OR product_name IS NULL"""
