"""Build small feed tables for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from retail_bi.schemas import FEED_COLUMNS, FEED_FILES_SCHEMA, FEED_ROWS_SCHEMA

BASE = {
    "category": "Office",
    "city": "Springfield",
    "country": "United States",
    "customer_name": "Ann",
    "discount": None,
    "market": "US",
    "record_count": 1,
    "order_priority": "Low",
    "quantity": 1,
    "region": "East",
    "segment": "Consumer",
    "ship_date": dt.datetime(2014, 12, 1),
    "ship_mode": "Standard Class",
    "ship_cost": 1.0,
    "state": "Ohio",
    "subcategory": "Desks",
    "year": 2014,
    "market2": "North America",
    "weeknum": 1,
}


def feed_row(file_name: str, line_no: int, **values) -> tuple:
    row = dict(BASE)
    row.update(values)
    return (file_name, line_no) + tuple(row.get(c) for c in FEED_COLUMNS)


def write_feed(spark, folder: str, rows: list[tuple], files: list[tuple]) -> str:
    spark.createDataFrame(rows, FEED_ROWS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/feed_rows.parquet")
    spark.createDataFrame(files, FEED_FILES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")
    return folder


def one_file_log(name: str = "f1.tsv") -> list[tuple]:
    return [(name, "web", dt.datetime(2015, 1, 1), None, dt.date(2014, 12, 1), dt.date(2014, 12, 31))]
