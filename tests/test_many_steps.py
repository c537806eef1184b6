"""Many files or months at once give what they give one after another, in a single pass. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from retail_bi.config import list_dirs
from retail_bi.schemas import FEED_ROWS_SCHEMA
from retail_bi.streaming.daily_sales import daily_sales, update_daily_sales

from .feeds import feed_row


def line(file_name: str, line_no: int, order: str, day: dt.datetime, sales: float, product: str = "P1") -> tuple:
    keys = {"order_id": order, "customer_id": "C1", "order_date": day, "product_id": product, "product_name": "Desk"}
    return feed_row(file_name, line_no, row_id=None, sales=sales, profit=1.0, **keys)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def land(spark, landing, files: list[list[tuple]]) -> None:
    """One Parquet file for each list of lines, landing a minute apart."""
    landing.mkdir()
    for n, lines in enumerate(files):
        spark.createDataFrame(lines, FEED_ROWS_SCHEMA).coalesce(1).write.parquet(f"{landing}.{n}")
        (part,) = landing.parent.glob(f"{landing.name}.{n}/*.parquet")
        os.link(part, landing / f"{n}.parquet")
        os.utime(landing / f"{n}.parquet", (1_000_000 + 60 * n,) * 2)


def test_the_watermark_moves_between_files_that_arrive_together(spark, tmp_path):
    early, late = dt.datetime(2014, 1, 1), dt.datetime(2014, 6, 1)
    land(spark, tmp_path / "landing", [[line("a", 1, "O1", early, 1.0)], [line("b", 1, "O2", late, 2.0), line("b", 2, "O3", early, 4.0)], [line("c", 1, "O4", early, 8.0)]])
    update_daily_sales(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert len(list_dirs(spark, f"{tmp_path}/out/totals")) == 1
    assert {(r.order_day, r.lines, r.sales) for r in daily_sales(spark, f"{tmp_path}/out").collect()} == {(early.date(), 2, 5.0), (late.date(), 1, 2.0)}
