"""Daily sales by market, kept by a file stream under a watermark.

A batch takes every file that has arrived. The watermark moves from file to file, in
order of arrival, so the totals don't depend on how files are dealt to batches. A
batch saves what its files add to the totals, and the latest order date it has seen:
the stream's state, from which one that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_bi.config import list_dirs
from retail_bi.functions import as_money
from retail_bi.operators.prefix import running_aggregate
from retail_bi.operators.sequence import with_sequence_id
from retail_bi.plans.staging import valid_lines
from retail_bi.schemas import REQUIRED_KEY_COLUMNS
from retail_bi.streaming.ingest import arriving_lines

_ADDED = "order_day date, market string, lines bigint, sales decimal(28,4)"
_LATEST = "latest timestamp_ntz"


def _parts(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The folders of all batches (earlier than ``before``)."""
    names = [name for name in list_dirs(spark, folder) if before is None or int(name.split("=")[1]) < before]
    return [f"{folder}/{name}" for name in names]


def update_daily_sales(spark: SparkSession, landing: str, published: str, checkpoint: str, delay_days: int = 30) -> None:
    """Take in every new file of ``landing``, oldest first, and stop.

    Lines ordered more than ``delay_days`` before the latest order date of all
    earlier files are dropped, and so are lines without an order date. Lines that
    miss a key move the watermark but aren't counted.
    """
    landed = ["landed_at", "landed_as"]

    def publish(lines: DataFrame, batch: int) -> None:
        # Overwriting makes a batch that runs again harmless.
        own = lines.sparkSession
        lines = lines.persist()
        files = with_sequence_id(lines.groupBy(*landed).agg(F.max("order_date").alias("latest")), landed, name="seq")
        seen = running_aggregate(files, "seq", "latest", "seen", how="max", inclusive=False)
        earlier = _parts(own, f"{published}/latest", batch)
        before = own.read.schema(_LATEST).parquet(*earlier).agg(F.max("latest")).first()[0] if earlier else None
        watermark = F.greatest("seen", F.lit(before).cast("timestamp_ntz")) - F.expr(f"INTERVAL {int(delay_days)} DAYS")
        kept = (
            valid_lines(lines)
            .join(seen.select(*landed, watermark.alias("watermark")), landed)
            .filter(F.col("watermark").isNull() | (F.col("order_date") >= F.col("watermark")))
        )
        added = kept.groupBy(F.to_date("order_date").alias("order_day"), "market").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(as_money("sales")).alias("sales")
        )
        added.write.mode("overwrite").parquet(f"{published}/totals/part={batch}")
        files.agg(F.max("latest").alias("latest")).write.mode("overwrite").parquet(f"{published}/latest/part={batch}")
        lines.unpersist()

    needed = dict.fromkeys([*landed, *REQUIRED_KEY_COLUMNS, "market", "sales"])
    stream = arriving_lines(spark, landing).select(*needed).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def daily_sales(spark: SparkSession, published: str) -> DataFrame:
    """The totals of every day and market: order_day, market, lines and sales."""
    parts = _parts(spark, f"{published}/totals")
    added = spark.read.schema(_ADDED).parquet(*parts) if parts else spark.createDataFrame([], _ADDED)
    return added.groupBy("order_day", "market").agg(F.sum("lines").alias("lines"), F.sum("sales").cast("double").alias("sales"))
