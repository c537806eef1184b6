"""Load the feed's history month by month, as jobs that sign what they write.

A job merges its month's files into the four tables and stamps each row with the
id of the job that inserted it and of the one that last changed its values. Jobs
that are due together are merged in one pass over their lines, with the result that
they have one after another. A finished job is noted; run again, it changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import DEFAULT_LOAD_TS, list_dirs, read_text, remove_own_path, scratch_root, write_text
from retail_bi.plans.staging import STAGED_LINES_CTE, valid_lines
from retail_bi.plans.upserts import TABLES, merge_steps

_FINISHED = "_FINISHED"
_CHANGES = "job_id string, table_name string, inserted bigint, updated bigint, rows_after bigint"


def finished_jobs(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that each finished job of a store wrote to, in the order in which they ran."""
    noted = {f"{store}/{name}": read_text(spark, f"{store}/{name}/{_FINISHED}") for name in list_dirs(spark, store)}
    return {job_id: folder for folder, job_ids in noted.items() if job_ids for job_id in job_ids.split("\n")}


def run_jobs(
    spark: SparkSession, store: str, job_ids: list[str], valid: DataFrame, load_ts: _dt.datetime = DEFAULT_LOAD_TS
) -> str:
    """Merge the lines of new jobs, in the order of ``job_ids``, into the newest tables of ``store``; returns their folder.

    ``valid`` holds valid staged lines with the ``job_id`` and its place in the list as
    ``step``. The folder holds the four tables after the last job and ``changes``: for
    each job and table, the keys inserted, the earlier keys whose values changed, and the rows.
    """
    done = finished_jobs(spark, store)
    before, target = (list(done.values()) or [None])[-1], f"{store}/{len(done):06d}-{job_ids[-1]}"
    stored = {name: spark.read.parquet(f"{before}/{name}") for name in TABLES} if before else None
    merged = merge_steps(spark, valid, stored, f"{target}/steps", load_ts)
    changes = []
    for name, rows in merged.items():
        rows.filter("latest").drop("step", "inserted", "altered", "latest").write.mode("overwrite").parquet(f"{target}/{name}")
        counts = spark.read.parquet(f"{target}/steps/{name}").groupBy("step").agg(F.count_if("inserted").alias("new"), F.count_if("altered").alias("altered"))
        # A row for each job.
        by_step = {r.step: r for r in counts.collect()}
        total = stored[name].count() if stored else 0
        for step, job_id in enumerate(job_ids):
            new, altered = (by_step[step].new, by_step[step].altered) if step in by_step else (0, 0)
            total += new
            changes.append((job_id, name, new, altered, total))
    spark.createDataFrame(changes, _CHANGES).coalesce(1).write.mode("overwrite").parquet(f"{target}/changes")
    remove_own_path(spark, f"{target}/steps")
    write_text(spark, f"{target}/{_FINISHED}", "\n".join(job_ids))
    return target


def load_in_monthly_jobs(
    spark: SparkSession, staged: DataFrame, files: DataFrame, store: str, load_ts: _dt.datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """Run a job for each calendar month in which files were first delivered, and report what each changed.

    Files without an entry in the delivery log form a last job, without a month.
    """
    scratch_root(spark)
    first = files.groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))
    month = F.trunc("first_delivered_at", "month").alias("load_month")
    months = staged.select("file_name", "file_id").distinct().join(first, "file_name", "left").select("file_id", month).checkpoint()
    due = [r.load_month for r in months.select("load_month").distinct().orderBy(F.col("load_month").asc_nulls_last()).collect()]
    jobs = {f"{load_month:%Y-%m}" if load_month else "unlogged": load_month for load_month in due}
    if not jobs:
        return spark.createDataFrame([], "load_month date, " + _CHANGES.split(", ", 1)[1])
    done = finished_jobs(spark, store)
    new = [job_id for job_id in jobs if job_id not in done]
    if new:
        steps = spark.createDataFrame([(step, job_id, jobs[job_id]) for step, job_id in enumerate(new)], "step int, job_id string, month date")
        own = months.join(F.broadcast(steps), F.col("load_month").eqNullSafe(F.col("month"))).select("file_id", "step", "job_id")
        run_jobs(spark, store, new, valid_lines(staged).join(own, "file_id"), load_ts)
        done = finished_jobs(spark, store)
    folders = dict.fromkeys(done[job_id] for job_id in jobs)
    changes = reduce(DataFrame.unionByName, [spark.read.schema(_CHANGES).parquet(f"{folder}/changes") for folder in folders])
    months_of = spark.createDataFrame([(month, job_id) for job_id, month in jobs.items()], "load_month date, job_id string")
    return months_of.join(changes, "job_id").drop("job_id")


# --- DuckDB statement computing the same report, for tests of this module.

_BY_ROW_ID = "(row_id IS NULL, coalesce(row_id, 0), id)"
_JOB_TABLES = {
    "customers": ("customer_id", "(customer_name, segment, market)", "id"),
    "orders": ("order_id, customer_id, order_date", "(priority, city, state, country, region)", _BY_ROW_ID),
    "products": ("product_id, product_name", "(category, subcategory)", "id"),
    "orders_products": (
        "order_id, customer_id, order_date, product_id, product_name",
        "(quantity, sales, discount, profit, ship_date, ship_mode, ship_cost)",
        _BY_ROW_ID,
    ),
}
MONTHLY_JOBS_SQL = f"""WITH {STAGED_LINES_CTE},
months AS (
    SELECT s.file_id, CAST(date_trunc('month', l.first_delivered_at) AS DATE) AS load_month
    FROM staged_files s LEFT JOIN file_log l USING (file_name)
),
jobs AS (SELECT load_month, row_number() OVER (ORDER BY load_month NULLS LAST) AS job FROM (SELECT DISTINCT load_month FROM months)),
lines AS (SELECT v.*, j.job FROM valid v JOIN months USING (file_id) JOIN jobs j ON j.load_month IS NOT DISTINCT FROM months.load_month)
""" + "\nUNION ALL\n".join(
    f"""SELECT j.load_month, '{name}' AS table_name,
       count(*) FILTER (WHERE k.first_job = j.job) AS inserted,
       count(*) FILTER (WHERE k.first_job < j.job AND k.now IS DISTINCT FROM k.before) AS updated,
       count(k.first_job) AS rows_after
FROM jobs j LEFT JOIN (
    SELECT j.job, min(l.job) AS first_job, arg_max({values}, {order}) AS now,
           arg_max({values}, {order}) FILTER (WHERE l.job < j.job) AS before
    FROM jobs j JOIN lines l ON l.job <= j.job GROUP BY j.job, {keys}
) k ON k.job = j.job
GROUP BY j.load_month, j.job"""
    for name, (keys, values, order) in _JOB_TABLES.items()
)
