"""Keep every version of a customer's details with the file that brought it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_bi.config import list_dirs, path_exists, write_text
from retail_bi.plans.staging import STAGED_LINES_CTE

DETAILS = ["customer_name", "segment", "market"]
_FINISHED = "_FINISHED"


def extend_history(valid: DataFrame, files: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The versions that the valid staged lines add to an ``earlier`` history, together with it.

    The lines' files come after all that the history knows. Lines are first reduced
    to a customer's latest of each file, so that even a customer with very many
    lines leaves one row for each file to compare.
    """
    arrived = files.groupBy("file_name").agg(F.min("delivered_at").alias("valid_from"))
    states = (
        valid.groupBy("customer_id", "file_id", F.col("file_name").alias("from_file"))
        .agg(F.max(F.struct("id", *DETAILS)).alias("latest"))
        .select("customer_id", "file_id", "from_file", *[F.col(f"latest.{c}").alias(c) for c in DETAILS], F.lit(None).cast("int").alias("version"))
        .join(arrived.withColumnRenamed("file_name", "from_file"), "from_file", "left")
    )
    if earlier is not None:
        # The current version is what the first new file is compared with.
        states = states.unionByName(earlier.filter("is_current").drop("is_current").withColumn("file_id", F.lit(0)))
    in_order = Window.partitionBy("customer_id").orderBy("file_id")
    same = F.struct(*DETAILS).eqNullSafe(F.lag(F.struct(*DETAILS)).over(in_order))
    steps = states.withColumn("step", F.coalesce("version", F.when(same, 0).otherwise(1)))
    versions = steps.withColumn("version", F.sum("step").over(in_order).cast("int")).filter(F.col("step") > 0)
    current = F.col("version") == F.max("version").over(Window.partitionBy("customer_id"))
    result = versions.select("customer_id", "version", *DETAILS, "from_file", "valid_from", current.alias("is_current"))
    return result if earlier is None else earlier.filter("NOT is_current").unionByName(result)


def update_history(spark: SparkSession, valid: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Take the files that the history in ``folder`` doesn't cover yet into it, and return it.

    Each update writes a new copy beside the last finished one; without new files
    nothing is written.
    """
    finished = [name for name in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{name}/{_FINISHED}")]
    last = f"{folder}/{finished[-1]}" if finished else None
    earlier = covered = None
    if last:
        earlier, covered = spark.read.parquet(f"{last}/versions"), spark.read.parquet(f"{last}/files")
        valid = valid.join(covered, "file_name", "left_anti")
        if valid.isEmpty():
            return earlier
    target = f"{folder}/{len(finished):06d}-{uuid.uuid4().hex}"
    extend_history(valid, files, earlier).write.parquet(f"{target}/versions")
    taken = valid.select("file_name").distinct()
    (taken.unionByName(covered) if last else taken).write.parquet(f"{target}/files")
    write_text(spark, f"{target}/{_FINISHED}", "")
    return spark.read.parquet(f"{target}/versions")


# --- DuckDB statement computing the same history, for tests of this module.

CUSTOMER_HISTORY_SQL = f"""WITH {STAGED_LINES_CTE},
states AS (
    SELECT customer_id, file_id, file_name, arg_max((customer_name, segment, market), id) AS d
    FROM valid GROUP BY customer_id, file_id, file_name
),
steps AS (
    SELECT *, lag(file_id) OVER w IS NULL OR d IS DISTINCT FROM lag(d) OVER w AS starts
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY file_id)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY file_id) AS INTEGER) AS version,
       d[1] AS customer_name, d[2] AS segment, d[3] AS market, file_name AS from_file,
       first_delivered_at AS valid_from,
       row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC) = 1 AS is_current
FROM steps LEFT JOIN file_log USING (file_name) WHERE starts"""
